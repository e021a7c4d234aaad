"""Turning post text into terms.

The Korean morphological analyzer the feeds were designed for is not
available, so terms come from a stated, deterministic stand-in:

* a term is a maximal run of Latin letters (A-Z, a-z, À-Ö, Ø-ö, ø-ÿ) or of
  Hangul syllables (U+AC00-U+D7A3); everything else, digits included, only
  separates runs;
* a Latin run is a term tagged ``Alpha``;
* a Hangul run becomes the longest dictionary term ``t`` such that the run is
  ``t`` or ``t`` followed by one particle; failing that, the run minus its
  longest trailing particle, if anything remains.  Hangul terms are tagged
  ``Noun``.

The noun lookup is built from the dictionary side: every Hangul dictionary
term ``t`` yields the runs ``t`` and ``t + particle``, each mapped to ``t``.
That table grows with the catalog, not with the posts, so it is broadcast
and every token is resolved inside its own task with no shuffle and no hot
key.  Compounds are not split and verbs may pass as nouns; downstream steps
accept any table of tokens, so a real analyzer can replace this one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypemeter.functions.text import once
from hypemeter.plans.joins import bounded_broadcast
from hypemeter.plans.scratch import stored

LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
HANGUL_SYLLABLES = "가-힣"
TERM_PATTERN = f"[{LATIN_LETTERS}]+|[{HANGUL_SYLLABLES}]+"
HANGUL_RUN = f"^[{HANGUL_SYLLABLES}]+\\z"

# Korean particles that may follow a noun inside one run of syllables.
PARTICLES = (
    "은", "는", "이", "가", "을", "를", "의", "에", "에서",
    "도", "와", "과", "로", "으로", "만", "까지",
)

# All particle alternatives are anchored at the end of the run, so the
# leftmost match is the longest trailing particle.
_ANY_PARTICLE = "(?:" + "|".join(sorted(PARTICLES, key=len, reverse=True)) + ")"
_TRAILING_PARTICLE = _ANY_PARTICLE + "\\z"
# The same for each of several runs in one text, with a space between them.
# The first look ahead passes over Latin letters without trying each particle.
_PARTICLE_AFTER_RUN = f"(?=[{HANGUL_SYLLABLES}])" + _ANY_PARTICLE + "(?= |\\z)"

ALPHA = "Alpha"
NOUN = "Noun"
COUNTED_TAGS = (ALPHA, NOUN)

# The noun lookup has (1 + number of particles) rows per Hangul dictionary
# term; about 5 million short rows stay within a few hundred MB per executor.
NOUN_LOOKUP_MAX_ROWS = 5_000_000


def noun_lookup(dictionary: DataFrame) -> DataFrame:
    """Map each Hangul run that names a dictionary term to that term.

    Columns: run, noun.  A run that is both ``t`` and ``t' + particle`` for
    two dictionary terms maps to the longer term.
    """
    nouns = (
        dictionary.select(F.col("term").alias("noun"))
        .where(F.col("noun").rlike(HANGUL_RUN))
        .distinct()
    )
    endings = F.array(F.lit(""), *[F.lit(p) for p in PARTICLES])
    runs = nouns.select(
        "noun", F.explode(F.transform(endings, lambda p: F.concat(F.col("noun"), p))).alias("run")
    )
    return runs.groupBy("run").agg(F.max_by("noun", F.length("noun")).alias("noun"))


def strip_trailing_particle(run):
    """``run`` without its longest trailing particle (unchanged when it has none)."""
    return F.regexp_replace(run, _TRAILING_PARTICLE, "")


def _runs(posts: DataFrame, keep) -> DataFrame:
    """One row per Latin or Hangul run of ``title || body``, with the ``keep`` columns."""
    text = F.concat(F.coalesce("title", F.lit("")), F.coalesce("body", F.lit("")))
    return posts.select(
        *keep, F.explode(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)).alias("run")
    )


def _resolve(runs: DataFrame, lookup: DataFrame, keep, small, extra=(), how: str = "left") -> DataFrame:
    """Map runs to terms and tags; rows whose term comes out empty are dropped.

    With ``how="inner"`` only runs in ``lookup`` stay.
    """
    lookup = bounded_broadcast(lookup, NOUN_LOOKUP_MAX_ROWS, small)
    tagged = runs.withColumn("is_hangul", F.col("run").rlike(f"^[{HANGUL_SYLLABLES}]"))
    term = (
        F.when(~F.col("is_hangul"), F.col("run"))
        .when(F.col("noun").isNotNull(), F.col("noun"))
        .otherwise(strip_trailing_particle(F.col("run")))
    )
    return (
        tagged.join(lookup, "run", how)
        .select(
            *keep,
            term.alias("term"),
            F.when(F.col("is_hangul"), F.lit(NOUN)).otherwise(F.lit(ALPHA)).alias("pos"),
            *extra,
        )
        .where(F.col("term") != "")
    )


def tokenize(
    posts: DataFrame, dictionary: DataFrame, keep=("feed", "day"), small: bool | None = None
) -> DataFrame:
    """One row per term occurrence of ``title || body``: the ``keep`` columns, term and pos.

    ``posts`` needs title, body and the ``keep`` columns.  Title and body are
    concatenated with no separator, so their edge words fuse.  ``small`` is an
    earlier size verdict for the noun lookup.
    """
    return _resolve(_runs(posts, keep), noun_lookup(dictionary), keep, small)


def count_terms(
    posts: DataFrame,
    dictionary: DataFrame,
    keep=("feed", "day"),
    small: bool | None = None,
    runs_first: bool = True,
) -> DataFrame:
    """Occurrences per ``keep`` columns, term and pos: the counts of :func:`tokenize`.

    Runs are counted first (map-side partial aggregation), so the noun lookup
    and the particle rule run once per distinct run of a feed-day instead of
    once per occurrence; since a run maps to one term, summing the run counts
    per term gives exactly the per-term occurrence counts.

    Without ``runs_first``, a lookup known to be ``small`` turns runs into
    terms where the posts are: more lookups, but one shuffle instead of two.
    """
    runs, lookup = _runs(posts, keep), noun_lookup(dictionary)
    if small and not runs_first:
        return _resolve(runs, lookup, keep, small).groupBy(*keep, "term", "pos").agg(F.count(F.lit(1)).alias("n"))
    runs = runs.groupBy(*keep, "run").agg(F.count(F.lit(1)).alias("k"))
    resolved = _resolve(runs, lookup, keep, small, extra=("k",))
    return resolved.groupBy(*keep, "term", "pos").agg(F.sum("k").cast("bigint").alias("n"))


def term_sets(posts: DataFrame, dictionary: DataFrame, small: bool | None = None) -> tuple[DataFrame, DataFrame]:
    """(each post once, (post, terms) with the distinct lower-cased terms of each post that has any).

    Rows of ``posts`` with equal ``post`` must have equal title and body.  A
    post's runs travel together, as one text, so its key moves once and not
    with every term.  They also stay together while they become terms: most
    nouns are what the particle rule leaves of a run, and only the few runs
    that the dictionary reads otherwise are looked up and grouped by post.
    """
    text = F.concat(F.coalesce("title", F.lit("")), F.coalesce("body", F.lit("")))
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0))
    posts_once = stored(
        posts.select("post", F.array_join(found, " ").alias("runs")).dropDuplicates(["post"]), "post-runs"
    )
    run = F.explode(F.split("runs", " ")).alias("run")
    lookup = noun_lookup(dictionary).where(F.col("noun") != strip_trailing_particle(F.col("run")))
    if not small:
        # most forms of a large catalog's nouns are never written
        written = posts_once.select(run).distinct()
        lookup, small = stored(lookup.join(written, "run", "left_semi"), "written-nouns"), None
    looked_up = (
        _resolve(posts_once.select("post", run), lookup, ("post", "run"), small, how="inner")
        .groupBy("post")
        .agg(F.collect_list("run").alias("known"), F.collect_list("term").alias("nouns"))
    )
    others = F.array_join(F.array_except(F.split("runs", " "), F.coalesce("known", F.array())), " ")
    by_rule = F.split(F.lower(F.regexp_replace(others, _PARTICLE_AFTER_RUN, "")), " ")
    terms = F.array_remove(F.array_union(by_rule, F.coalesce("nouns", F.array())), "")
    sets = posts_once.join(looked_up, "post", "left").select("post", once(terms).alias("terms"))
    return posts_once.select("post"), sets.where(F.size("terms") > 0)


def normalize_text(text, rules=None):
    """Normalize post text before tokenizing with an ordered list of regex rules.

    The default squeezes three or more repeats of one Hangul jamo or one
    punctuation mark to two ('ㅋㅋㅋㅋㅋ' -> 'ㅋㅋ') and collapses runs of white
    space; callers may pass their own ``(pattern, replacement)`` rules.
    """
    rules = DEFAULT_NORMALIZE_RULES if rules is None else rules
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text


# Ordered normalization rules: (Java regex, replacement).
DEFAULT_NORMALIZE_RULES = (
    # three or more of the same compatibility jamo (laughter, crying) -> two
    ("([ㄱ-ㆎ])\\1{2,}", "$1$1"),
    # three or more of the same punctuation mark -> two
    ("([!?.~^])\\1{2,}", "$1$1"),
    # runs of white space -> one space
    ("\\s{2,}", " "),
)


# Word classes of the full tagging, tried in this order.
URL = "URL"
NUMBER = "Number"
JOSA = "Josa"
KOREAN_PARTICLE = "KoreanParticle"
PUNCTUATION = "Punctuation"
_WORD_PATTERN = (
    "https?://\\S+"
    f"|[{HANGUL_SYLLABLES}]+"
    f"|[{LATIN_LETTERS}]+"
    "|[0-9]+(?:[.,][0-9]+)*"
    "|[ㄱ-ㆎ]+"
    f"|[^\\s{LATIN_LETTERS}0-9{HANGUL_SYLLABLES}ㄱ-ㆎ]+"
)


def tag_words(
    posts: DataFrame, dictionary: DataFrame, keep=("feed", "source", "day"), small: bool | None = None
) -> DataFrame:
    """Every word of ``title || body`` with a part-of-speech tag, in text order.

    A stand-in for a Korean morphological analyzer: links are ``URL``,
    digit groups ``Number``, Latin runs ``Alpha``, runs of bare jamo
    (laughter, crying) ``KoreanParticle`` and other symbols ``Punctuation``.
    A Hangul run splits into its noun (as in :func:`tokenize`, ``Noun``) and
    the particle after it (``Josa``).  ``position`` numbers the words of a
    post from 0; a noun and its particle share the position of their run.
    """
    text = F.concat(F.coalesce("title", F.lit("")), F.coalesce("body", F.lit("")))
    words = posts.select(
        *keep,
        F.posexplode(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)).alias("position", "run"),
    )
    lookup = bounded_broadcast(noun_lookup(dictionary), NOUN_LOOKUP_MAX_ROWS, small)
    run = F.col("run")
    is_hangul = run.rlike(f"^[{HANGUL_SYLLABLES}]")
    noun = F.when(F.col("noun").isNotNull(), F.col("noun")).otherwise(strip_trailing_particle(run))
    rest = F.substring(run, F.length(noun) + 1, F.length(run))
    other_tag = (
        F.when(run.rlike("^https?://"), F.lit(URL))
        .when(run.rlike("^[0-9]"), F.lit(NUMBER))
        .when(run.rlike(f"^[{LATIN_LETTERS}]"), F.lit(ALPHA))
        .when(run.rlike("^[ㄱ-ㆎ]"), F.lit(KOREAN_PARTICLE))
        .otherwise(F.lit(PUNCTUATION))
    )
    parts = F.when(
        is_hangul,
        F.array(
            F.struct(noun.alias("word"), F.lit(NOUN).alias("pos")),
            F.struct(rest.alias("word"), F.lit(JOSA).alias("pos")),
        ),
    ).otherwise(F.array(F.struct(run.alias("word"), other_tag.alias("pos"))))
    return (
        words.join(lookup, "run", "left")
        .select(*keep, "position", F.inline(parts))
        .where(F.col("word") != "")
    )
