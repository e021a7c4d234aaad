"""Property tests: JVM split semantics, the corroboration gate and partition independence."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hypemeter.functions.text import java_split
from hypemeter.operators.scoring import mention_score
from hypemeter.operators.tokens import tokenize

DAY = dt.date(2024, 1, 1)


def jvm_split(text: str, sep: str) -> list[str]:
    """String.split with a literal delimiter, as the original jobs used it."""
    parts = text.split(sep)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.text(alphabet="a§★, ", max_size=12), min_size=1, max_size=40),
    st.sampled_from(["§§", "§§★§★§§", ",", "★"]),
)
def test_java_split_matches_jvm(spark, texts, sep):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(java_split(F.col("s"), sep)).collect()]
    assert got == [jvm_split(t, sep) for t in texts]


def pairwise_mention(hits):
    """Mention scores by the original self-join: a weak tier counts when it forms more
    than one pair with the entity's hit rows."""
    scores = {}
    entities = {h[0] for h in hits}
    for e in entities:
        rows = [h for h in hits if h[0] == e]
        strong = [n * w for _, _, w, n in rows if w == 1.0]
        weak = 0.0
        has_tier = False
        for w in {w for _, _, w, _ in rows if w < 1.0}:
            tier = [n * w2 for _, _, w2, n in rows if w2 == w]
            if len(tier) * len(rows) > 1:
                weak += min(tier)
                has_tier = True
        if strong or has_tier:
            scores[e] = round(sum(strong) + weak, 9)
    return scores


hit_rows = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.sampled_from(["a", "b", "c", "d"]),
        st.sampled_from([0.25, 0.3, 0.5, 1.0, 2.0]),
        st.integers(1, 6),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=8, deadline=None)
@given(hit_rows, st.integers(1, 6))
def test_window_gate_equals_pairwise_definition(spark, hits, partitions):
    df = spark.createDataFrame(
        [(DAY, e, t, w, n, n * w) for e, t, w, n in hits],
        "day date, entity_id long, term string, weight double, n long, points double",
    ).repartition(partitions)
    got = {r["entity_id"]: round(r["score"], 9) for r in mention_score(df).collect()}
    assert got == pairwise_mention(hits)


PARTICLE_LIST = ["은", "는", "이", "가", "을", "를", "의", "에", "에서", "도", "와", "과", "로", "으로", "만", "까지"]
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+|[가-힣]+")


def brute_force_terms(text: str, nouns: set[str]) -> list[tuple[str, str]]:
    """The term rule written directly: longest noun leaving nothing or one particle,
    else the run minus its longest trailing particle."""
    out = []
    for run in LATIN.findall(text):
        if not ("가" <= run[0] <= "힣"):
            out.append((run, "Alpha"))
            continue
        best = None
        for cut in range(len(run), 0, -1):
            head, rest = run[:cut], run[cut:]
            if head in nouns and (rest == "" or rest in PARTICLE_LIST):
                best = head
                break
        if best is None:
            best = run
            for p in sorted(PARTICLE_LIST, key=len, reverse=True):
                if run.endswith(p):
                    best = run[: -len(p)]
                    break
        if best:
            out.append((best, "Noun"))
    return out


syllables = st.sampled_from(["오", "버", "워", "치", "젤", "다", "롤", "러", "코", "스", "터", "으", "로", "에", "서", "까", "지", "를", "의", "은"])
words = st.one_of(
    st.text(syllables, min_size=1, max_size=6),
    st.text(alphabet="abcÀé", min_size=1, max_size=4),
    st.sampled_from(["12", " ", "ㅋㅋ", "!", "-"]),
)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.lists(words, min_size=1, max_size=12).map(" ".join), min_size=1, max_size=20),
    st.sets(st.text(syllables, min_size=1, max_size=4), min_size=1, max_size=8),
)
def test_tokenizer_matches_the_rule(spark, texts, nouns):
    # made-up texts and nouns for the test
    posts = spark.createDataFrame(
        [(i, "news", DAY, t, "") for i, t in enumerate(texts)],
        "post long, feed string, day date, title string, body string",
    )
    dictionary = spark.createDataFrame(
        [(n, k, 1.0) for k, n in enumerate(sorted(nouns))], "term string, entity_id long, weight double"
    )
    got = sorted(
        (r["post"], r["term"], r["pos"])
        for r in tokenize(posts, dictionary, keep=("post", "feed", "day")).collect()
    )
    want = sorted((i, term, pos) for i, t in enumerate(texts) for term, pos in brute_force_terms(t, nouns))
    assert got == want
