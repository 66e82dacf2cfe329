"""Finding and masking personal data, by bootstrapped contextual extraction. Built-in functions only.

Validated e-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The words
around every identifier, seed or not, are its patterns, such as ``reach me at _``. On the graph of
patterns and identifiers, two steps alternate: a pattern is trusted if far more of its identifiers
are of one kind than chance explains, and the other identifiers under a trusted pattern are taken
to be of that kind too. These may in turn vouch for further patterns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    create_map,
    exists,
    explode,
    forall,
    inline,
    inline_outer,
    left,
    length,
    lit,
    lower,
    position,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from callsieve.llm.columns import (
    content_hash,
    let,
    mask_row,
    prefix_sums,
    sanitize_text,
)
from callsieve.operators.joins import salted_join
from callsieve.workspace import Scratch, materialize

# The forms of the seeds. Possessive groups and look-behinds change no match, but keep a long run of
# letters or digits from overflowing the stack or taking quadratic time.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# A mention is a token with a digit or an @, continued over the separators between digits. No seed reaches beyond one.
_MENTION_PATTERN = r"(?<![A-Za-z0-9._%+@-])(?=[A-Za-z._%+-]*+[0-9@])(?:(?<=[0-9])[ ().-]++(?=[0-9])|[A-Za-z0-9._%+@-])++"


@dataclass(frozen=True)
class BootstrapConfig:
    """How far to go from the seeds.

    A pattern's precision is discounted by ``standard_errors`` (Wilson's lower bound), and must still
    cover ``min_reliability`` of the way from chance to certainty. An identifier is discovered if
    trusted patterns make up ``min_trusted_share`` of its own. It needs ``min_digits``, or an @.
    """

    rounds: int = 4
    standard_errors: float = 3.0
    min_reliability: float = 0.3
    min_trusted_share: float = 0.1
    min_digits: int = 6


def find_personal_data(
    documents: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """For each row, ``doc_id`` and its ``spans``: ``kind``, ``start``, ``end`` and ``confidence``.

    Seeds have a kind of ``SEED_FORMS`` and confidence 1. A discovery has the kind that its patterns
    point to, as in ``likely_phone``, and is marked wherever it occurs. Offsets count code points,
    the end being exclusive. Spans are ordered by start, and on a tie as in ``SEED_FORMS``.

    A null or empty text has no spans, and a long one is searched whole. Null ids and repeated rows
    are passed on, and copies add nothing to a pattern's support. An empty table gives an empty one.
    """
    rows = documents.select("doc_id", content_hash().alias("content"))
    return _with_spans(rows, _spans_by_content(documents, settings)).select(
        "doc_id", "spans"
    )


def mask_personal_data(
    documents: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Every row with all its columns, and in ``text`` a tag such as ``<EMAIL>`` in place of each span.

    Overlapping spans give one tag, that of the first. A text without spans, null included, stays as
    it is, and one without a mention is not even shuffled.
    """
    spans = _spans_by_content(documents, settings)
    may_change = exists(
        _extract_mention_values(), lambda value: _is_identifier(value, settings)
    )
    rows = documents.where(may_change).select(
        "doc_id", struct("*").alias("row"), content_hash().alias("content")
    )
    changed = _with_spans(rows, spans).select(mask_row()).select("row.*")
    return documents.where(~may_change).union(changed)


def _with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    joined = salted_join(
        rows, spans.drop("count"), ["content"], "left", spread_by="doc_id", counts=spans
    )
    return joined.withColumn("spans", coalesce("spans", array()))


def _spans_by_content(documents: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """For each distinct text that has any: ``content``, ``spans``, and the ``count`` of its copies."""
    with Scratch(documents.sparkSession) as scratch:
        mentions = scratch.store(_extract_mentions(documents, settings))
        unknown = mentions.where(size("seeds") == 0).select(
            "content", "start", "instance"
        )
        discovered = salted_join(
            unknown,
            _discover_identifiers(mentions, settings, scratch),
            ["instance"],
            spread_by="start",
        )
        spans = mentions.select(
            "content", inline("seeds"), lit(1.0).alias("confidence")
        ).unionByName(
            discovered.select(
                "content",
                concat(lit("likely_"), "kind").alias("kind"),
                "start",
                (col("start") + length("instance")).alias("end"),
                "confidence",
            )
        )
        rank = array_position(lit(list(SEED_PATTERNS)), col("kind"))
        sortable = struct(
            "start", rank, struct("kind", "start", "end", "confidence").alias("span")
        )
        ordered = sort_array(collect_set(sortable))["span"]
        copies = (count("*") / size(ordered)).cast("long")
        return materialize(
            spans.groupBy("content").agg(ordered.alias("spans"), copies.alias("count"))
        )


def _extract_mention_values() -> Column:
    """The mentions of a text in order. Most texts have neither a digit nor an @, which is much quicker to see."""
    found = regexp_extract_all(sanitize_text(), lit(_MENTION_PATTERN), 0)
    return when(sanitize_text().rlike("[0-9@]"), found).otherwise(array())


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_identifier(value: Column, settings: BootstrapConfig) -> Column:
    """Whether a mention is more than a small number. All that hold a seed are, however few their digits."""
    enough_digits = length(_extract_digits(value)) >= min(settings.min_digits, 10)
    return value.rlike(r"@[A-Za-z0-9-]|" + SEED_PATTERNS["ip"]) | enough_digits


def _extract_mentions(documents: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Each identifier of each text: ``content``, ``start``, ``instance``, its ``patterns`` and the ``seeds`` in it."""

    def in_context(gaps: Column) -> Column:
        return transform(
            let(
                _extract_mention_values(), lambda values: _locate_matches(values, gaps)
            ),
            lambda match, place: struct(
                match["value"].alias("value"),
                match["start"].alias("offset"),
                right(gaps[place], lit(48)).alias("before"),
                left(gaps[place + 1], lit(48)).alias("after"),
            ),
        )

    value, offset = col("value"), col("offset")
    instance = btrim(value, lit("._%-"))
    return (
        documents.where(sanitize_text().rlike("[0-9@]"))
        .select(content_hash().alias("content"), "text")
        .select(
            "content",
            inline_outer(let(split(sanitize_text(), _MENTION_PATTERN), in_context)),
        )
        .where(_is_identifier(value, settings))
        .select(
            "content",
            (offset + position(instance, value) - 1).alias("start"),
            instance.alias("instance"),
            _context_patterns(col("before"), col("after")).alias("patterns"),
            concat(*(_find_seeds(kind, value, offset) for kind in SEED_PATTERNS)).alias(
                "seeds"
            ),
        )
    )


def _locate_matches(values: Column, gaps: Column) -> Column:
    """Each match as ``value`` and ``start``, from the matches of a pattern and the text split by it."""
    steps = zip_with(
        F.slice(gaps, 1, size(values)),
        values,
        lambda gap, value: length(gap) + length(value),
    )
    return zip_with(
        values,
        prefix_sums(steps),
        lambda value, end: struct(
            value.alias("value"), (end - length(value)).alias("start")
        ),
    )


def _find_seeds(kind: str, mention: Column, offset: Column) -> Column:
    """The leftmost matches of one form in a mention, without those that fail its check."""
    form = SEED_PATTERNS[kind]
    matches = let(
        regexp_extract_all(mention, lit(form), 0),
        lambda found: _locate_matches(found, split(mention, form)),
    )
    return transform(
        F.filter(matches, lambda match: _is_valid(kind, match["value"])),
        lambda match: struct(
            lit(kind).alias("kind"),
            (offset + match["start"]).alias("start"),
            (offset + match["start"] + length(match["value"])).alias("end"),
        ),
    )


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return forall(
            split(value, r"\."),
            lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
        )
    if kind == "card":
        return when(
            length(_extract_digits(value)).between(14, 19),
            _passes_luhn(_extract_digits(value)),
        ).otherwise(False)
    if kind == "phone":
        return length(_extract_digits(value)).between(10, 15)
    return lit(True)


def _passes_luhn(digits: Column) -> Column:
    def weighed(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(digits), ""), weighed)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def _context_patterns(before: Column, after: Column) -> Column:
    """The slot with the word before it, the two before it, one on each side, and the two after it."""

    def word(context: Column, place: int) -> Column:
        return try_element_at(
            regexp_extract_all(lower(context), lit(r"\p{L}+"), 0), lit(place)
        )

    previous = word(before, -1)
    following = word(after, 1)
    space = lit(" ")
    return array_compact(
        array(
            concat(previous, lit(" _")),
            concat(word(before, -2), space, previous, lit(" _")),
            concat(previous, lit(" _ "), following),
            concat(lit("_ "), following, space, word(after, 2)),
        )
    )


def _discover_identifiers(
    mentions: DataFrame, settings: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """The identifiers that are no seeds but keep their company: ``instance``, ``kind`` and ``confidence``."""
    seed_kind = try_element_at("seeds.kind", lit(1)).alias("seed_kind")
    edges = scratch.store(
        mentions.select(
            "instance", seed_kind, explode("patterns").alias("pattern")
        ).distinct()
    )
    patterns = scratch.store(edges.groupBy("pattern").count())
    instances = scratch.store(
        edges.groupBy("instance").agg(
            count("*").alias("count"), F.min("seed_kind").alias("kind")
        )
    )
    of_kind = dict(instances.groupBy("kind").count().collect())
    chance = create_map(
        *(
            lit(x)
            for kind in SEED_PATTERNS
            for x in (kind, _smoothed_share(of_kind, kind))
        )
    )[col("kind")]

    of_seeds = edges.where(col("seed_kind").isNotNull())
    seed_votes = of_seeds.select(
        "pattern", col("seed_kind").alias("kind"), lit(1.0).alias("confidence")
    )
    open_edges = edges.where(col("seed_kind").isNull()).drop("seed_kind")
    discovered = instances.select(
        "instance", "kind", lit(1.0).alias("confidence")
    ).limit(0)
    votes, trust = seed_votes, None
    for _ in range(settings.rounds):
        trusted = scratch.store(
            _select_reliable_patterns(votes, patterns, chance, settings)
        )
        before = trust
        trust = trusted.agg(_exact_sum("precision")).first()[0]
        if trust == before:
            break
        vouched = salted_join(
            open_edges, trusted, ["pattern"], spread_by="instance", counts=patterns
        )
        discovered = scratch.store(
            _classify_instances(vouched, instances.drop("kind"), settings)
        )
        new_votes = salted_join(
            open_edges, discovered, ["instance"], spread_by="pattern", counts=instances
        )
        votes = seed_votes.unionByName(new_votes.drop("instance"))
    return discovered


def _exact_sum(column: str) -> Column:
    """Decimals add up alike in any order."""
    return F.sum(col(column).cast("decimal(18, 6)")).cast("double")


def _smoothed_share(counts: dict, key: str) -> float:
    return counts.get(key, 0) / (sum(counts.values()) + 1)


def _select_reliable_patterns(
    votes: DataFrame, patterns: DataFrame, chance: Column, settings: BootstrapConfig
) -> DataFrame:
    """``pattern``, ``kind`` and ``precision``: the share of the pattern's identifiers that are of the kind."""
    n = col("count")
    precision = col("support") / col("count")
    z = settings.standard_errors
    margin = z * sqrt(precision * (1 - precision) / n + z**2 / 4 / n / n)
    at_least = (precision + z**2 / 2 / n - margin) / (1 + z**2 / n)
    return (
        votes.groupBy("pattern", "kind")
        .agg(_exact_sum("confidence").alias("support"))
        .join(patterns, "pattern")
        .where(at_least >= chance + settings.min_reliability * (1 - chance))
        .select("pattern", "kind", precision.alias("precision"))
    )


def _classify_instances(
    vouched: DataFrame, instances: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Each identifier with the kind and the precision of its best pattern. A tie goes to the later kind by name."""
    return (
        vouched.groupBy("instance")
        .agg(
            count("*").alias("trusted"),
            F.max(struct("precision", "kind")).alias("best"),
        )
        .join(instances, "instance")
        .where(col("trusted") >= settings.min_trusted_share * col("count"))
        .select("instance", "best.kind", col("best.precision").alias("confidence"))
    )
