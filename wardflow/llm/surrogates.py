"""Pseudonymize personal data (PII) with synthetic surrogates that keep the text usable.

Each distinct entity gets a candidate surrogate from a keyed hash of its value. Candidates that collide with a
real entity in the corpus or with another entity's surrogate are regenerated. The mapping is therefore
one-to-one: an entity has the same surrogate in every document, and distinct entities stay distinct.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.entities import (
    HINT_PATTERN,
    SHAPE_PATTERN,
    find_mentions,
    generate_surrogate,
    match_formatting,
)
from wardflow.llm.frames import (
    SLICE_BYTES,
    document_key,
    materialize,
    with_text_columns,
)
from wardflow.llm.ragged import iter_bounded_slices
from wardflow.operators.skew import salted_join

_MAX_ATTEMPTS = 64
_MENTIONS_SCHEMA = "mentions array<struct<start: int, spelling: string, kind: string, value: string, gender: string>>"


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``n_replaced`` and the sorted entity ``kinds`` found.

    Detects e-mail and IPv4 addresses, phone, card, bank-account and social-security numbers, labelled or
    prefixed secrets, and names that follow a title or begin with a common given name. Numbers keep their
    format and get valid check digits. Names keep their script, case and gender.

    Keep ``key`` secret: anyone who has it can test guesses of the original values. If omitted, it is derived
    from all entities in the corpus, so surrogates are consistent across reruns but not across corpora.

    Texts without entities, including null and empty ones, are unchanged, and long texts are not truncated.
    Duplicate rows are kept and get identical results, and ids may be null or non-unique. Existing ``n_replaced``
    and ``kinds`` columns are overwritten, and other columns are preserved. Empty input gives an empty result.

    Only texts that may contain an entity are shuffled. ``docs`` is read three times and must be deterministic.
    """
    keyed_docs = docs.drop("n_replaced", "kinds").select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    detected = with_text_columns(
        keyed_docs.select("document", "row.text"), _detect_mentions, _MENTIONS_SCHEMA
    )
    mentions = materialize(detected.select("document", F.inline("mentions")).distinct())
    entities = materialize(
        mentions.groupBy("kind", "value").agg(F.min("gender").alias("gender"))
    )
    resolved = salted_join(
        mentions,
        assign_surrogates(entities, key or _derive_corpus_key(entities)),
        ["kind", "value"],
    )

    edit = F.struct("start", "spelling", "kind", "surrogate")
    edits = resolved.groupBy("document").agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )
    is_candidate = F.arrow_udf(_may_contain_entities, "boolean")(
        F.col("row.text").cast("string")
    )
    # Send only texts that have edits to the Python replacement UDF.
    rewritten = F.arrow_udf(_apply_replacements, "string")(
        F.when(F.col("edits").isNotNull(), F.col("row.text")), "edits"
    )
    candidates = keyed_docs.where(is_candidate)
    changed = candidates.join(edits, "document", "left").select(
        F.col("row").withField("text", F.coalesce(rewritten, "row.text")).alias("row"),
        F.coalesce("edits.kind", F.array()).alias("kinds"),
    )
    unchanged = keyed_docs.where(~is_candidate).select("row", F.array().alias("kinds"))
    kinds_expr = "sort_array(array_distinct(kinds)) AS kinds"
    return changed.union(unchanged).selectExpr(
        "row.*", "bigint(size(kinds)) AS n_replaced", kinds_expr
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a collision-free ``surrogate`` to each distinct ``(kind, value)``, taking its ``gender`` into account."""

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "surrogate",
                pa.array([generate_surrogate(key, **row) for row in batch.to_pylist()]),
            )

    pending = entities.select("kind", "value", "gender")
    assigned = []
    for attempt in range(_MAX_ATTEMPTS):
        with_attempt = pending.withColumn("attempt", F.lit(attempt))
        candidates = materialize(
            with_attempt.mapInArrow(
                generate_candidates, f"{with_attempt.schema.toDDL()}, surrogate string"
            )
        )
        reserved_values = reduce(
            DataFrame.union,
            [df.select("surrogate") for df in assigned],
            entities.select("value"),
        )
        available = candidates.join(
            reserved_values.toDF("surrogate"), "surrogate", "left_anti"
        )
        deduplicated = available.groupBy("surrogate").agg(
            F.min(F.struct("kind", "value")).alias("entity")
        )
        assigned.append(materialize(deduplicated.select("entity.*", "surrogate")))
        pending = candidates.join(assigned[-1], ["kind", "value"], "left_anti").select(
            "kind", "value", "gender"
        )
        if assigned[-1].count() == candidates.count():
            return reduce(DataFrame.union, assigned)
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate: their formats have too few values"
    )


def _derive_corpus_key(entities: DataFrame) -> bytes:
    checksums = entities.agg(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "kind", "value")) for seed in range(4))
    ).first()
    return hashlib.sha256(repr(tuple(checksums)).encode()).digest()


def _may_contain_entities(texts: pa.Array) -> pa.Array:
    """Flag texts that pass the regex prefilter. Never null, so the predicate and its negation cover all rows."""
    has_hint = pc.match_substring_regex(texts, HINT_PATTERN)
    has_shape = pc.match_substring_regex(texts, SHAPE_PATTERN)
    return pc.and_(has_hint, has_shape).fill_null(False)


def _detect_mentions(texts: pa.Array) -> dict:
    flagged_texts = zip(texts, _may_contain_entities(texts).to_pylist(), strict=True)
    return {
        "mentions": [
            list(map(vars, find_mentions(text.as_py()))) if is_candidate else []
            for text, is_candidate in flagged_texts
        ]
    }


def _apply_replacements(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    def iter_segments(text: str, replacements: list[dict]) -> Iterator[str]:
        offset = 0
        for edit in replacements:
            yield text[offset : edit["start"]]
            yield match_formatting(edit["spelling"], edit["kind"], edit["surrogate"])
            offset = edit["start"] + len(edit["spelling"])
        yield text[offset:]

    # Nearly every text in a batch changes, so rewrite one slice at a time to limit memory use.
    for texts, edits in batches:
        for row_slice in iter_bounded_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            pairs = zip(
                texts[row_slice].to_pylist(), edits[row_slice].to_pylist(), strict=True
            )
            yield pa.array(
                [
                    text and "".join(iter_segments(text, replacements))
                    for text, replacements in pairs
                ],
                pa.string(),
            )
