"""Hand-traced requirement cases: text -> rendering with home department math."""

DEPARTMENTS = [
    (0, "mathematics", "math", None),
    (1, "computer science", "compsci", "cs"),
    (2, "biology", "biology", "bio"),
    (3, "integrative biology", "integbi", None),
    (4, "electrical engineering", "el eng", "ee"),
    (5, "physics", "physics", None),
    (6, "ethnic studies", "eth std", None),
    (7, "english", "english", None),
    (8, "earth and planetary science", "earth sci", "eps"),
    (9, "film/media, new", "film", None),
]

CASES = [
    ("1a", "math 1a"),
    ("53 and 54", "and[math 53][math 54]"),
    ("1a and/or 16a", "or[math 1a][math 16a]"),
    ("physics 7a plus 53 as well as 54", "and[physics 7a][math 53][math 54]"),
    ("53 or 54 and 55", "and[or[math 53][math 54]][math 55]"),
    ("(53 and 54) or 55", "and[math 53][or[math 54][math 55]]"),
    ("53, 54, and 55", "and[math 53][math 54][math 55]"),
    ("1a, 1b, or 16a", "or[math 1a][math 1b][math 16a]"),
    ("53, 54.", "and[math 53][math 54]"),
    ("53; 54; or 55", "or[and[math 53][math 54]][math 55]"),
    ("cs 61a; or physics 7a and 7b", "or[compsci 61a][and[physics 7a][math 7b]]"),
    ("53; organic chemistry 3a", "and[math 53][math 3a]"),
    ("integrative biology 35 or bio 1a", "or[integbi 35][biology 1a]"),
    ("ee 16a/16b", "or[el eng 16a][math 16b]"),
    ("cs61a", "math cs61a"),
    ("1a-1c", "and[math 1a][math 1b][math 1c]"),
    ("1a-1b-1c", "and[math 1a][math 1b][math 1c]"),
    ("10-12", "None"),
    ("1c-1a", "None"),
    ("1a-", "None"),
    ("state-of-the-art 53", "math 53"),
    ("54 (may be taken concurrently)", "math 54 conc"),
    ("1a-1b taken concurrently", "and[math 1a conc][math 1b conc]"),
    ("135a is a prerequisite to 135b or consent of instructor", "math 135a"),
    ("17a is not prerequisite to 17b", "None"),
    ("consent of instructor or director", "None"),
    ("1a. a score of 4 on the exam", "math 1a"),
    ("e.g. 53 or 54", "or[math 53][math 54]"),
    ("60 units", "None"),
    ("completion of 60 units", "None"),
    ("1a 1b", "math 1a"),
    ("1a then 1b", "None"),
    ("53 and 1a-1b or equivalent", "and[math 53][math 1a][math 1b]"),
    ("earth and planetary science 50", "earth sci 50"),
    ("53; or Earth and Planetary Science c50 and earth sci 3", "or[math 53][and[earth sci c50][earth sci 3]]"),
    ("earth and planetary science, physics 7a", "physics 7a"),
    ("film/media, new 5, 53, or 54", "or[film 5][math 53][math 54]"),
    ("2a-2b or 1a or 1b", "or[and[math 2a][math 2b]][math 1a][math 1b]"),
]
