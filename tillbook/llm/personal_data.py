"""Pseudonymization of personal data (PII) and secrets in text, using only column expressions.

Mentions are deduplicated into entities. For each entity, candidate surrogates are derived from a secret key
until one collides with neither a real value in the corpus nor another entity's surrogate. Distinct entities
therefore stay distinct, each is replaced consistently, and no real value is reused as a surrogate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from tillbook.llm.entities import (
    ENTITY_TYPES,
    NAME_ENTITY_TYPES,
    PERSON_PATTERN,
    START_BOUNDARY,
    TITLES,
)
from tillbook.llm.surrogates import (
    generate_candidate,
    normalize_identity,
    apply_mention_format,
)
from tillbook.operators.sizes import prepare_lookup_side
from tillbook.sources.workspace import materialize_as_parquet

_VALUE_PATTERN = "|".join(
    f"(?:{entity_type.pattern})" for entity_type in ENTITY_TYPES.values()
)
_ALL_ENTITY_TYPES = ENTITY_TYPES | NAME_ENTITY_TYPES
_MAX_ATTEMPTS = 1024


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each row's `doc_id`, pseudonymized `text`, `n_entities`, and `replacements` in text order.

    Replaces email addresses, secrets, web tokens, PEM private keys, IBANs, card, social security and
    phone numbers, IP addresses, and names that follow a title or a known given name, including parts
    of such a name that appear alone in the same text. A surrogate preserves the original's length,
    script, separators and capitalization (for a private key, only its line structure), and a name's
    gender; it is longer only if nearly all values of that format are taken. Given names are permuted
    among themselves. Surrogates are deterministic for a given key and corpus, and can't be reversed
    without the key. Each replacement records its `kind` and `surrogate`, never the original value.

    Text without personal data, including null or empty text, is returned unchanged. Long texts are scanned
    in full. When entities collide on a candidate, the one that sorts first gets it. Duplicate rows and
    null ids are preserved, other columns are ignored, and an empty input gives an empty result.
    """
    rewritten = _replace_mentions(docs.select("doc_id", "text"), key)
    return rewritten.select(
        "row.*", size("replacements").cast("long").alias("n_entities"), "replacements"
    )


def pseudonymize_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """Rewrite `text` as `pseudonymize` does, keeping all rows and columns and updating `n_chars` if present."""
    row = col("row")
    if "n_chars" in docs.columns:
        length = F.length(row["text"]).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(size("replacements") > 0, length).otherwise(row["n_chars"])
        )
    return _replace_mentions(docs, key).select(row.alias("row")).select("row.*")


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (`kind`, `identity`) row a `surrogate` that is unique within its kind.

    Except for given names, a surrogate never equals a real value of the same kind.
    """
    pending = materialize_as_parquet(entities)
    real_values = pending.filter(col("kind") != "given_name").select(
        "kind", col("identity").alias("surrogate")
    )
    assigned = pending.limit(0).withColumn("surrogate", col("identity"))
    surrogate = generate_candidate(col("kind"), col("identity"), col("attempt"), key)
    first_attempt, last_attempt = 0, 0
    while first_attempt < _MAX_ATTEMPTS:
        attempts = pending.withColumn(
            "attempt", explode(sequence(lit(first_attempt), lit(last_attempt)))
        )
        newly_assigned = materialize_as_parquet(
            materialize_as_parquet(attempts.withColumn("surrogate", surrogate))
            .join(
                real_values.union(assigned.drop("identity")),
                ["kind", "surrogate"],
                "left_anti",
            )
            .groupBy("kind", "identity")
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
            .groupBy("kind", "surrogate")
            .agg(F.min("identity").alias("identity"))
        )
        assigned = assigned.unionByName(newly_assigned)
        if newly_assigned.count() == pending.count():
            return assigned
        pending = materialize_as_parquet(
            pending.join(newly_assigned, ["kind", "identity"], "left_anti")
        )
        # Few entities remain, so try more candidates per entity on each retry.
        first_attempt = last_attempt + 1
        last_attempt = 2 * last_attempt + 7
    raise ValueError(
        "there are more entities of one kind than values to replace them with"
    )


def _replace_mentions(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each full `row` with rewritten text, plus its `replacements`. Only rows with mentions are joined."""
    scanned = materialize_as_parquet(
        docs.select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("number"),
            regexp_extract_all(
                "text", lit(f"{START_BOUNDARY}(?:{_VALUE_PATTERN}|{PERSON_PATTERN})"), 0
            ).alias("found"),
        )
    )
    has_mentions = coalesce(size("found") > 0, lit(False))
    matched_docs = scanned.filter(has_mentions).withColumn(
        "pattern", _mention_pattern(col("found"))
    )
    text = col("row.text")
    mentions = materialize_as_parquet(
        matched_docs.select(
            "number",
            posexplode(regexp_extract_all(text, "pattern", 0)).alias(
                "position", "mention"
            ),
        )
        .select("number", "position", inline(array(_parse_mention(col("mention")))))
        .withColumn("identity", normalize_identity(col("kind"), col("body")))
    )
    surrogates = assign_surrogates(
        mentions.filter("identity != ''").select("kind", "identity").distinct(), key
    )

    value = concat(
        "head",
        apply_mention_format(col("kind"), col("body"), coalesce("surrogate", lit(""))),
        "tail",
    )
    replacement = struct("kind", value.alias("surrogate")).alias("replacement")
    replacements = (
        mentions.join(prepare_lookup_side(surrogates), ["kind", "identity"], "left")
        .groupBy("number")
        .agg(
            sort_array(collect_list(struct("position", replacement)))[
                "replacement"
            ].alias("replacements")
        )
    )
    segments = split(text, col("pattern"))
    rewritten_segments = zip_with(
        segments,
        "replacements",
        lambda segment, repl: concat_ws("", segment, repl["surrogate"]),
    )
    new_row = (
        col("row").withField("text", array_join(rewritten_segments, "")).alias("row")
    )
    # A person match may consist only of titles, which leaves nothing to replace.
    joined = matched_docs.join(replacements, "number", "left")
    rewritten = joined.withColumn(
        "replacements", coalesce("replacements", array())
    ).select(new_row, "replacements")
    return rewritten.union(scanned.filter(~has_mentions).select("row", array()))


def _mention_pattern(matches: Column) -> Column:
    """Build a per-document regex matching any entity value or any word of the names found in that document.

    These words contain only letters, so they need no escaping.
    """
    person_mentions = F.filter(
        matches, lambda mention: mention.rlike(f"^{PERSON_PATTERN}$")
    )
    names = regexp_extract_all(
        array_join(person_mentions, " "), lit(NAME_ENTITY_TYPES["surname"].pattern), 0
    )
    name_pattern = nullif(array_join(array_except(names, lit(TITLES)), "|"), lit(""))
    combined_pattern = concat(
        lit(rf"{START_BOUNDARY}(?:{_VALUE_PATTERN}|(?<!\p{{L}})(?:"),
        name_pattern,
        lit(r")(?!\p{L}|-\p{Lu}\p{Ll}))"),
    )
    return coalesce(combined_pattern, lit(f"{START_BOUNDARY}(?:{_VALUE_PATTERN})"))


def _parse_mention(mention: Column) -> Column:
    """Parse a mention into its `kind`, the `body` to replace, and the `head` and `tail` to preserve."""

    def parse_as(kind: str) -> Column:
        entity_type = _ALL_ENTITY_TYPES[kind]
        pattern = f"(?s)^((?:{entity_type.head})?+)(.+?)((?:{entity_type.tail})?)$"
        head, body, tail = (
            regexp_extract(mention, pattern, group) for group in (1, 2, 3)
        )
        return struct(
            lit(kind).alias("kind"),
            head.alias("head"),
            body.alias("body"),
            tail.alias("tail"),
        )

    # Only a secret can fail to match in isolation, since its detection may have relied on a trailing quote.
    full_matches = (
        when(mention.rlike(f"^(?:{entity_type.pattern})$"), parse_as(kind))
        for kind, entity_type in _ALL_ENTITY_TYPES.items()
    )
    return coalesce(*full_matches, parse_as("secret"))
