"""Default rule sets of the catalog jobs.

Every job takes its rules as parameters; these are the defaults. The values
must stay exactly as written for results to agree with catalogs cleaned by the
original rules.
"""

from __future__ import annotations

# Letters of the A-to-Z directory whose department pages are ingested.
LETTERS = "abcdefghijklmnopqrstuvwxyz"

# Site root prefixed to the directory's relative links.
ROOT_URL = "http://catalog.univ-example.edu"

# School year Y: a course runs in fall Y, spring Y+1 and summer Y+1.
SCHOOL_YEAR = 2021

# Seminar, field-study and independent-study numbers whose courses are dropped.
DROP_NUMBERS = ["24", "39", "84", "97", "98", "99", "197", "198", "199"]

# Code prefixes whose courses are dropped: honors, summer session.
DROP_PREFIXES = ["h", "n"]

# Code prefix removed from course numbers: reading and composition.
STRIP_PREFIXES = ["r"]

# Code suffix cut from course numbers: American cultures.
STRIP_SUFFIXES = ["ac"]

# Division buckets by course number: (label, lowest number, highest number).
DIVISIONS = [
    ("lower", 0, 99),
    ("upper", 100, 199),
    ("graduate", 200, 299),
    ("professional", 300, 499),
]

# Courses without a division whose number reaches this are dropped.
DIVISION_DROP_FROM = 500

# Value recodes per column; the label "delete" drops the course instead.
FIELD_RECODES = {
    "level": {
        "graduate": "graduate",
        "professional course for teachers or prospective teachers": "professional",
        "other professional": "professional",
        "graduate examination preparation": "delete",
        "undergraduate": "undergraduate",
    },
    "grading": {
        "letter grade": "letter grade",
        "offered for satisfactory/unsatisfactory grade only": "pass/fail",
        "offered for pass/not pass grade only": "pass/fail",
        "the grading option will be decided by the instructor when the class is offered": "undecided",
    },
    "final": {
        "final exam not required": "final exam not required",
        "final exam required": "final exam required",
        "alternative to final exam": "alternative to final exam",
        "final exam to be decided by the instructor when the class is offered": "undecided",
        "final exam required, with common exam group": "group final exam",
    },
}

# Boilerplate prerequisite phrases masked before parsing, applied in this order
# as plain substrings (earlier entries shadow longer later ones).
MASK_PHRASES = [
    "consent of instructor",
    "consent of instructor or director",
    "this course is open to graduate students, with priority given to students in mechanical engineering’s master of engineering program",
    "priority given to freshmen and sophomores",
    "upper division status",
    "at the discretion of the instructor",
    "at discretion of instructor",
    "graduate standing",
    "enrollment is strictly limited to and required of all anthropology and medical anthropology graduate s tudents who have not been advanced to candidacy",
    "graduate standing",
    "limited to senior honors candidates",
    "doctoral candidate",
    "m.s. or ph.d. standing",
    "advancement to candidacy or instructor permission",
    "primarily for juniors and seniors in the major",
    "senior standing and qualifying scholastic record",
    "appointment as a graduate student instructor",
    "graduate student researcher appointment",
    "equivalent",
    "reading and composition requirement satisfied",
    "satisfaction of the reading and composition requirement",
    "reading and composition requirement",
    "those set by instructor",
    "determined by offering",
    "regulations set by college of letters and science",
]

# Marker that replaces a masked phrase; upper case, so it never reads as a course.
MARKER = "PLACEHOLDER"

# A clause mentioning any of these is not a course requirement and is dropped.
NOISE_CLAUSE_WORDS = ["score", "though neither is required"]

# Abbreviations whose periods are removed before sentence splitting, in order.
ABBREVIATIONS = ["ph.d.", "ph.d", "e.g."]

# Connectives in priority order, with the operator each one stands for.
CONNECTIVES = [
    (" and ", "and"),
    (" plus ", "and"),
    (" & ", "and"),
    ("as well as ", "and"),
    (" or ", "or"),
    (" and/or ", "or"),
    ("/", "or"),
]

# Phrases that make a fragment a statement about another course.
NEGATED_DIRECTIONS = ["is not prerequisite to", "may be taken before"]
DIRECTIONS = ["is a prerequisite to", "is prerequisite to", "is prerequisite for"]

# Grades that do not complete a course.
FAILING_GRADES = ["F", "NP", "I"]
