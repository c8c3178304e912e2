"""Detect personal data (PII) with regular expressions and learned context patterns. Uses only DataFrame functions.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex. These matches seed Snowball-style
bootstrapping (Agichtein and Gravano, 2000): the one or two words before or after a mention are its context patterns,
patterns that mostly occur next to trusted values become trusted, and any identifier next to a trusted pattern becomes
a trusted value in turn. For example, "reach me at" is learned from email addresses and then detects a chat handle.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.execution import materialize, repartition_if_small
from quayline.functions.columns import (
    alias_without_pushdown,
    alias_columns,
    explode_records,
)
from quayline.llm.support.documents import texts
from quayline.operators.joins import lookup_join

# Span kind for values discovered through context patterns.
DISCOVERED = "identifier"

# Maximum number of phrases to broadcast as a filter before counting. Above this, all corpus phrases are counted.
MAX_BROADCAST_PHRASES = 1_000_000

# Size of the context window on each side of a mention, in characters.
CONTEXT_CHARACTERS = 100

_VALUE_HASH = "xxhash64(lower(value))"
_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, product) -> total + product % 10 + int(product > 9))"""


class PiiPattern(NamedTuple):
    """A regex, a substring every match contains (``clue``), and a SQL predicate on ``value`` and its ``digits``."""

    regex: str
    clue: str
    check: str


# Possessive quantifiers and anchoring to the start of a run keep long runs linear in time and avoid stack overflows.
PII_PATTERNS = {
    "email": PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "true",
    ),
    "ip": PiiPattern(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        ".",
        "forall(split(value, '[.]'), part -> nvl(try_cast(part AS int) <= 255, false))",
    ),
    "card": PiiPattern(
        r"[0-9](?:[ -]?[0-9])++",
        "",
        f"if(length(digits) BETWEEN 14 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    ),
    "phone": PiiPattern(
        r"\+[0-9][ ().0-9-]+[0-9]", "+", "length(digits) BETWEEN 10 AND 15"
    ),
}

# Candidate identifiers: groups of digits, or a token of six or more characters containing a digit, @ or _.
CANDIDATE_PATTERN = PiiPattern(
    r"(?<![\w.@+-])(?=\(?[A-Za-z.+-]*+[0-9@_])(?:[+(]?[0-9][ ().0-9-]{5,}[0-9](?![\w@])|[\w.@+-]{5,}\w)",
    "",
    "true",
)

PII_KINDS = [*PII_PATTERNS, DISCOVERED]
_CANDIDATE_KIND = PII_KINDS.index(DISCOVERED)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting patterns and values during bootstrapping.

    Attributes:
        iterations: Maximum number of iterations, and therefore of hops from a seed to a discovered value.
        min_support: Minimum number of distinct trusted values a pattern must occur with.
        min_confidence: Minimum confidence for a pattern or value to be trusted.
        unknown_weight: Weight of a not-yet-trusted identifier as evidence against a pattern. A plain word has weight 1.
    """

    iterations: int = 4
    min_support: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.1


def find_personal_data(
    documents: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Find PII spans in the full text of each document.

    Each of the ``PII_PATTERNS`` yields leftmost, non-overlapping matches. A match that fails validation is dropped
    without retrying its substrings. A discovered value is reported wherever it occurs, unless it overlaps a seed.
    The ``value`` column of ``known`` supplies additional seed values, such as customer numbers.

    Null text is treated as empty. Each input row produces one output row, including duplicates and rows with a null id,
    but duplicates count only once as evidence. Other columns are ignored, and empty input returns an empty result.

    Returns:
        ``doc_id`` and ``spans``, sorted by start and then in ``PII_KINDS`` order. Each span has a ``kind``, a ``start``
        and exclusive ``end`` in code points, and a ``confidence``, which is 1 for seeds.
    """
    text_df = texts(documents).withColumn("row", F.xxhash64("doc_id", "text"))
    mentions = materialize(_extract_mentions(repartition_if_small(text_df)))
    is_candidate = F.col("kind") == _CANDIDATE_KIND
    seeds = mentions.filter(~is_candidate).withColumn("confidence", F.lit(1.0))
    seed_values = seeds.select("value")
    if known is not None:
        seed_values = seed_values.union(known.select(*alias_columns(value=_VALUE_HASH)))
    trusted = _bootstrap_trusted_values(
        seed_values,
        _build_pattern_graph(mentions, repartition_if_small(text_df), settings),
        settings,
    )
    discovered = lookup_join(mentions.filter(is_candidate), trusted, ["value"], "inner")
    spans = (
        seeds.unionByName(discovered)
        .groupBy("row")
        .agg(
            *alias_columns(
                spans="array_sort(collect_list(struct(start, kind, end, confidence)))"
            )
        )
    )

    def format_span(span: Column) -> Column:
        kind = F.get(F.lit(PII_KINDS), span.kind)
        return F.struct(
            *alias_columns(
                kind=kind, start=span.start, end=span.end, confidence=span.confidence
            )
        )

    formatted_spans = F.coalesce(F.transform("spans", format_span), F.array())
    return (
        text_df.select("doc_id", "row")
        .join(spans, "row", "left")
        .select("doc_id", formatted_spans.alias("spans"))
    )


def _extract_mentions(text_df: DataFrame) -> DataFrame:
    """Extract all seeds, and candidates that do not overlap a seed, with their offsets and context words.

    Spark's regex extraction returns no offsets, so they are derived from the lengths of matches and the gaps between.
    """
    patterns = [*PII_PATTERNS.values(), CANDIDATE_PATTERN]
    match_cols = {
        f"matches_{kind}": F.when(
            F.col("text").contains(pattern.clue),
            F.regexp_extract_all("text", F.lit(pattern.regex), 0),
        )
        for kind, pattern in enumerate(patterns)
    }
    matches_by_kind = explode_records(
        {
            "kind": F.lit(kind),
            "matches": name,
            "gaps": F.when(F.size(name) > 0, F.split("text", pattern.regex)),
        }
        for kind, (name, pattern) in enumerate(zip(match_cols, patterns, strict=True))
    )
    matches_with_context = F.arrays_zip(
        "matches", "gaps", F.expr("slice(gaps, 2, size(matches)) AS following")
    )
    validation_cases = " ".join(
        f"WHEN {kind} THEN {pattern.check}" for kind, pattern in enumerate(patterns)
    )
    matches = (
        text_df.filter(F.col("text").rlike("[0-9@_]"))
        .select("row", "text", alias_without_pushdown(**match_cols))
        .select("row", matches_by_kind)
        .filter("size(matches) > 0")
        .select(
            "row", "kind", F.posexplode(matches_with_context).alias("number", "match")
        )
        .filter("match.matches IS NOT NULL")
        .select(
            "*",
            *alias_columns(
                value="match.matches",
                digits="regexp_replace(match.matches, '[^0-9]', '')",
            ),
        )
        .select(
            "row",
            "kind",
            "number",
            *alias_columns(
                is_valid=f"CASE kind {validation_cases} END",
                gap="length(match.gaps)",
                size="length(value)",
                value=_VALUE_HASH,
                before=F.slice(
                    F.reverse(_words(F.right("match.gaps", F.lit(CONTEXT_CHARACTERS)))),
                    1,
                    2,
                ),
                after=F.slice(
                    _words(F.left("match.following", F.lit(CONTEXT_CHARACTERS))), 1, 2
                ),
            ),
        )
    )
    forward_window = Window.partitionBy("row").orderBy("start", "kind")
    reverse_window = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind"))
    is_seed = F.col("kind") != _CANDIDATE_KIND
    return (
        matches.repartition("row")
        .distinct()
        .withColumn(
            "end",
            F.sum(F.expr("gap + size")).over(
                Window.partitionBy("row", "kind").orderBy("number")
            ),
        )
        .withColumn("start", F.expr("end - size"))
        .filter("is_valid")
        .withColumn(
            "last_end", F.max(F.when(is_seed, F.col("end"))).over(forward_window)
        )
        .withColumn(
            "next_start", F.min(F.when(is_seed, F.col("start"))).over(reverse_window)
        )
        .filter(
            is_seed
            | F.expr("nvl(last_end, 0) <= start AND end <= nvl(next_start, end)")
        )
        .select("row", "kind", "start", "end", "value", "before", "after")
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _bootstrap_trusted_values(
    seeds: DataFrame, graph: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Alternately score patterns and values until no new ``value`` is trusted or the iteration limit is reached."""
    graph = materialize(graph)
    trusted = materialize(seeds.distinct().withColumn("confidence", F.lit(1.0)))
    count = trusted.count()
    for _ in range(settings.iterations):
        patterns = _find_trusted_patterns(graph, trusted, settings)
        scored_values = (
            lookup_join(graph, patterns, ["pattern"], "inner")
            .groupBy("value")
            .agg(*alias_columns(confidence="1 - exp(sum(log1p(-confidence)))"))
        )
        trusted = materialize(
            trusted.unionByName(scored_values)
            .groupBy("value")
            .agg(*alias_columns(confidence="max(confidence)"))
        )
        count, previous_count = trusted.count(), count
        if count == previous_count:
            break
    return trusted


def _find_trusted_patterns(
    graph: DataFrame, trusted: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the patterns that meet the support and confidence thresholds.

    Confidence is the weighted fraction of occurrences next to trusted values, smoothed by adding 1 to the denominator.
    """
    aggregations = alias_columns(
        support="count(confidence)",
        right="sum(mentions * confidence)",
        excused=f"{1 - settings.unknown_weight}D * sum(if(confidence IS NULL, mentions, 0))",
        occurrences="greatest(max(occurrences), sum(mentions))",
    )
    return (
        lookup_join(graph, trusted, ["value"])
        .groupBy("pattern")
        .agg(*aggregations)
        .withColumn("confidence", F.expr("right / (occurrences - excused + 1)"))
        .filter(
            (F.col("support") >= settings.min_support)
            & (F.col("confidence") >= settings.min_confidence)
        )
        .select("pattern", "confidence")
    )


def _build_pattern_graph(
    mentions: DataFrame, text_df: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Count ``mentions`` per ``pattern`` and ``value``, and join each pattern's total ``occurrences`` in the corpus."""
    contexts = explode_records(
        {
            "side": F.lit(side),
            "phrase": f"if(size({side}) >= {len(word_exprs)}, xxhash64({', '.join(word_exprs)}), NULL)",
        }
        for side, word_exprs in [
            ("before", ["before[0]"]),
            ("before", ["before[1]", "before[0]"]),
            ("after", ["after[0]"]),
            ("after", ["after[0]", "after[1]"]),
        ]
    )
    edges = (
        mentions.select("value", contexts)
        .filter("phrase IS NOT NULL")
        .groupBy("side", "phrase", "value")
        .count()
    )
    edges = materialize(edges.withColumnRenamed("count", "mentions"))
    eligible_patterns = (
        edges.groupBy("side", "phrase")
        .count()
        .filter(F.col("count") >= settings.min_support)
    )
    occurrences = _count_phrase_occurrences(
        text_df, materialize(eligible_patterns.select("phrase").distinct())
    )
    return lookup_join(edges, occurrences, ["phrase"], "inner").select(
        *alias_columns(pattern="xxhash64(side, phrase)"),
        "value",
        "mentions",
        "occurrences",
    )


def _count_phrase_occurrences(
    text_df: DataFrame, target_phrases: DataFrame
) -> DataFrame:
    """Count unigrams and bigrams in the corpus, filtering to ``target_phrases`` if it is small enough to broadcast."""
    phrases = (
        text_df.select(alias_without_pushdown(word=_words(F.col("text"))))
        .select(
            F.inline(
                F.arrays_zip("word", F.expr("slice(word, 2, size(word)) AS following"))
            )
        )
        .select(
            *alias_columns(
                phrase="explode(array(xxhash64(word), xxhash64(word, nvl(following, '.'))))"
            )
        )
    )
    if target_phrases.count() <= MAX_BROADCAST_PHRASES:
        phrases = phrases.join(F.broadcast(target_phrases), "phrase", "left_semi")
    return phrases.groupBy("phrase").agg(*alias_columns(occurrences="count(*)"))
