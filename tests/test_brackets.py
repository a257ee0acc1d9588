"""Parentheses as groups, on hand-traced texts."""

from catalog_engine.operators import brackets
from catalog_engine.operators import requirements as R
from tests.requirement_cases import CASES, DEPARTMENTS

GROUPED = [
    ("(53 and 54) or 55", "or[and[math 53][math 54]][math 55]", 1),
    ("1a and (53 or (54 and 55))", "and[math 1a][or[math 53][and[math 54][math 55]]]", 2),
    ("(53 and 54) and 55", "and[math 53][math 54][math 55]", 1),
    ("(1a, 1b, or physics 7a); 54 (may be taken concurrently)", "and[or[math 1a][math 1b][physics 7a]][math 54 conc]", 1),
    ("((53 or 54)) or (53 or 54)", "or[math 53][math 54][math 53][math 54]", 2),
    ("53 (or equivalent)", "math 53", 0),
    ("(53 and 54", "and[math 53][math 54]", 0),
    ("(60 units or 30 units) or 1a", "math 1a", 0),
    ("()", "None", 0),
]


def test_groups_in_parentheses(spark):
    plain = [(text, want, 0) for text, want in CASES if "(" not in text]
    cases = GROUPED + plain
    texts = spark.createDataFrame([(i, text, "math") for i, (text, _, _) in enumerate(cases)], "id BIGINT, prereq STRING, home STRING")
    categories = spark.createDataFrame(DEPARTMENTS, "ord INT, long_s STRING, short STRING, alt STRING")
    got = {r.id: (r.prereq, r.requirement, r.n_groups) for r in brackets.bracketed_requirements(texts, categories).collect()}
    wrong = [(got.get(i), case) for i, case in enumerate(cases) if got.get(i) != case]
    assert not wrong, wrong


def test_texts_without_parentheses_parse_as_before(spark, small_dir):
    texts = R.texts_with_home(*(spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("prereqs", "course_codes"))).where("NOT contains(prereq, '(')")
    categories = spark.read.parquet(f"{small_dir}/categories.parquet")
    before = R.render_requirements(texts, R.leaves(texts, categories))
    now = brackets.bracketed_requirements(texts, categories).drop("n_groups")
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, now.collect()))
