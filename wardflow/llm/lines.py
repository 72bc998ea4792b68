"""Near-duplicate line removal using an exact set-similarity join built only from DataFrame functions.

Exact duplicates are dropped first. The tokens of each remaining line are sorted by ascending frequency, and two
lines become a candidate pair only if they pass these filters, none of which produces false negatives:

- Prefix. Similar lines share more than ``g`` of their rarest tokens. Tokens are hashed into ``g`` groups, so two
  shared tokens must fall into the same group, and only such pairs are used as join keys. They are far more
  selective than single tokens (Wang et al., "Local similarity search for unstructured text", SIGMOD 2016).
- Length and position, as in Xiao et al., "Efficient similarity joins for near duplicate detection", WWW 2008.
- Parity. Each token flips one of 64 bits, so the Hamming distance between two bitmaps is a lower bound on the
  size of the symmetric difference. This bound is weak for long lines, so they use slightly longer prefixes and
  must share several keys.

A line is removed if *any* earlier line matches, so large clusters of similar lines are never expanded into all
pairs. Each line is first verified against the earliest line of each of its keys (the leader), and only
unmatched lines are compared with the key's other lines (the followers).
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.barrier import with_pushdown_barrier
from wardflow.llm.frames import document_key, materialize
from wardflow.operators.skew import Skew, can_broadcast, lookup_join

DEFAULT_THRESHOLD = 0.8

# Below this similarity, two matching lines may share fewer tokens than the prefix filter requires.
_MIN_THRESHOLD = 0.55
_OTHER_WHITESPACE = "\t\v\f\r"
_FREQUENCY_BUCKETS = 1 << 15
# A token's rank packs its frequency class into the high bits and its hash into this many low bits.
_HASH_BITS = 25
# A sample of the lines is enough to detect hot keys. Which keys are hot affects the plan, never the result.
_LINES_PER_SKEW_PROBE = 16
# Largest symmetric difference to replicate to each of a line's keys. Without a cap, the cost would be quadratic.
_MAX_INLINE_TOKENS = 64


@dataclass(frozen=True)
class _JaccardBounds:
    """Build integer SQL expressions for the bounds implied by a Jaccard similarity of at least ``top / bottom``."""

    top: int
    bottom: int

    def overlap(self, size: str, other_size: str) -> str:
        """Return the minimum overlap required for sets of these sizes to match."""
        divisor = self.top + self.bottom
        return (
            f"(({self.top}L * ({size} + {other_size}) + {divisor - 1}) div {divisor})"
        )

    def distance(self, size: str, other_size: str) -> str:
        """Return the maximum symmetric difference size for matching sets of these sizes."""
        return f"({size} + {other_size} - 2 * {self.overlap(size, other_size)})"

    def spare(self, size: str) -> str:
        """Return the maximum number of a set's tokens that can be missing from a match."""
        return f"({self.bottom - self.top}L * {size} div {self.bottom})"

    def smallest_with_spare(self, max_missing: str) -> str:
        divisor = max(self.bottom - self.top, 1)
        return f"(({self.bottom}L * {max_missing} + {divisor - 1}) div {divisor})"

    def may_match_another(self, size: str) -> str:
        return f"({self.bottom}L * {size} >= {self.top}L * ({size} + 1))"

    def groups(self, size: str) -> str:
        """Return a pair's token group count, given its larger set size. Powers of two keep the groups nested."""
        return f"shiftleft(1, int(log2(greatest({self.spare(size)}, 1) + 0.5D)))"

    def plausible(
        self, size_template: str = "{0}size", rest_template: str = "{0}rest"
    ) -> Column:
        """Build the length, parity and positional filters for key rows ``a`` and ``b`` from SQL field templates."""
        sizes, suffix_lengths = (
            [template.format(side) for side in ("a.", "b.")]
            for template in (size_template, rest_template)
        )
        smaller, larger = (
            f"{func}({', '.join(sizes)})" for func in ("least", "greatest")
        )
        num_groups = self.groups(larger)
        return F.expr(
            f"""
            {self.bottom}L * {smaller} >= {self.top}L * {larger}
            AND bit_count(a.parity ^ b.parity) <= {self.distance(*sizes)}
            AND least({", ".join(suffix_lengths)}) + {num_groups} + {_min_shared_keys(num_groups)} >= {self.overlap(*sizes)}"""
        )


def _min_shared_keys(num_groups: str) -> str:
    """Return the minimum number of keys a match shares: one per common prefix token beyond ``num_groups``."""
    return f"(1 + {num_groups} div 8)"


def remove_similar_lines(
    docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Remove each line whose token set has a Jaccard similarity of at least ``threshold`` with an earlier line's.

    Lines are split on line feeds and tokenized on ASCII whitespace, without normalization. They are ordered by
    ``doc_id`` and position. The earlier line may be in the same document, and may itself be removed. Returns
    every row with its remaining ``text``, ``n_lines`` (the original non-blank line count) and ``n_removed``.

    Blank lines are always kept, so null and empty texts are unchanged. Long lines are not truncated.
    Null ids sort first, and texts with the same id are ordered by hash. Rows with the same id and text are
    treated as one document and get the same result. Other columns are preserved, but existing ``n_lines`` and
    ``n_removed`` columns are replaced. Empty input produces empty output.
    """
    if not _MIN_THRESHOLD <= threshold <= 1:
        raise ValueError(f"The threshold has to be between {_MIN_THRESHOLD} and 1")
    bounds = _JaccardBounds(
        *Fraction(threshold).limit_denominator(1000).as_integer_ratio()
    )
    texts = docs.select(document_key().alias("document"), "text")
    token_sets = materialize(
        _distinct_token_sets(texts, _build_frequency_table(texts), bounds)
    )
    duplicates = _find_duplicate_lines(token_sets, texts, bounds)
    return _rebuild_texts(
        docs,
        lookup_join(
            token_sets.select("line", "document", "line_no"),
            duplicates,
            ["line"],
            "left_anti",
        ),
    )


def _split_lines() -> Column:
    """Split ``text`` into lines, normalizing whitespace to spaces because one delimiter is far cheaper to split on."""
    has_other_whitespace = F.expr(
        " OR ".join(f"contains(text, chr({ord(char)}))" for char in _OTHER_WHITESPACE)
    )
    normalized = F.when(
        has_other_whitespace, F.regexp_replace("text", f"[{_OTHER_WHITESPACE}]", " ")
    ).otherwise(F.col("text"))
    return F.split(normalized, "\n")


def _token_set() -> Column:
    return F.array_except(F.split("content", " "), F.array(F.lit("")))


def _hash_bucket(token: Column) -> Column:
    return F.crc32(token).bitwiseAND(_FREQUENCY_BUCKETS - 1).cast("int")


def _build_frequency_table(texts: DataFrame) -> Column:
    """Build a fixed-size constant array mapping each token hash bucket to its corpus-wide frequency class.

    The filters are exact under any global token order, so hash collisions only reduce selectivity.
    """
    tokens = texts.select(F.explode(_split_lines()).alias("content")).select(
        F.explode(F.split("content", " ")).alias("word")
    )
    counts = dict(tokens.groupBy(_hash_bucket(F.col("word"))).count().collect())
    frequency_classes = (
        counts.get(bucket, 0).bit_length() << _HASH_BITS
        for bucket in range(_FREQUENCY_BUCKETS)
    )
    return F.split(F.lit(",".join(map(str, frequency_classes))), ",").cast("array<int>")


def _distinct_token_sets(
    texts: DataFrame, frequency_table: Column, bounds: _JaccardBounds
) -> DataFrame:
    """Return each line's first occurrence, with a ``line`` id and its token set's ``size``, ``parity`` and ``prefix``.

    Tokens with colliding ranks both stay in the list, so collisions can only cause false positives in the filters.
    """

    def rank_token(token: Column) -> Column:
        token_hash = F.shiftright(F.crc32(token), 32 - _HASH_BITS).cast("int")
        # Spark sorts an array much faster when its elements are non-nullable.
        return F.coalesce(
            F.get(frequency_table, _hash_bucket(token)), F.lit(0)
        ).bitwiseOR(token_hash)

    lines = with_pushdown_barrier(texts, "document").select(
        "document", F.posexplode(_split_lines()).alias("line_no", "content")
    )
    ranks = F.sort_array(F.transform(_token_set(), rank_token))
    ranked = lines.where("ltrim(content) != ''").withColumn("ranks", ranks)
    # Sets too small to match a different set need no join keys, as long as they are deduplicated by token set.
    sorted_tokens = F.array_join(F.sort_array(_token_set()), " ")
    dedup_key = F.when(
        F.expr(bounds.may_match_another("size")), F.col("content")
    ).otherwise(sorted_tokens)
    signatures = _with_prefix_lengths(
        ranked.withColumn("size", F.size("ranks")), bounds
    ).select(
        F.xxhash64(dedup_key).alias("digest"),
        F.crc32(dedup_key).alias("check_digest"),
        "size",
        F.expr(
            "aggregate(ranks, 0L, (bits, rank) -> bits ^ shiftleft(1L, rank)) AS parity"
        ),
        F.expr(
            "struct(document, line_no, slice(ranks, 1, greatest(reach, far_reach)) AS prefix) AS at"
        ),
    )
    first_occurrences = signatures.groupBy(
        "digest", "check_digest", "size", "parity"
    ).agg(F.min("at").alias("at"))
    return first_occurrences.select(
        F.monotonically_increasing_id().alias("line"), "size", "parity", "at.*"
    )


def _with_prefix_lengths(token_sets: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Add prefix lengths: ``reach`` for the line's ``groups``, and ``far_reach`` for a longer match with twice as many."""
    min_longer_size = bounds.smallest_with_spare("2 * groups")
    max_missing = f"size - {bounds.overlap('size', min_longer_size)}"
    return token_sets.selectExpr("*", f"{bounds.groups('size')} AS groups").selectExpr(
        "*",
        f"int({bounds.spare('size')} + groups + {_min_shared_keys('groups')}) AS reach",
        f"int(IF({max_missing} < 0, 0, {max_missing} + 2 * groups + {_min_shared_keys('2 * groups')})) AS far_reach",
    )


def _build_prefix_keys(token_sets: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Emit a join key for each pair of prefix tokens in the same group. ``rest`` counts the tokens after the second."""
    matchable = _with_prefix_lengths(
        token_sets.where(bounds.may_match_another("size")), bounds
    )
    second_tokens = matchable.selectExpr("*", "posexplode(prefix) AS (j, second)")
    token_pairs = second_tokens.selectExpr("*", "posexplode(prefix) AS (i, first)")
    same_group = (
        "i < j AND (first ^ second) & (IF(j < reach, groups, 2 * groups) - 1) = 0"
    )
    # Two ranks hold about six bytes of hash. A wider key would only hurt shuffle compression.
    return token_pairs.where(same_group).selectExpr(
        "shiftleft(xxhash64(first, second), 16) AS key",
        "parity",
        "line",
        "size",
        "size - j - 1 AS rest",
    )


def _find_duplicate_lines(
    token_sets: DataFrame, texts: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Return the ``line`` ids of the token sets that match an earlier one."""
    skew = Skew.measure(
        _build_prefix_keys(
            token_sets.where(F.col("line") % _LINES_PER_SKEW_PROBE == 0), bounds
        ),
        ["key"],
    )
    candidate_keys = materialize(
        _filter_candidate_keys(_build_prefix_keys(token_sets, bounds), skew, bounds)
    )
    eligible_lines = (
        candidate_keys.groupBy("line", "size")
        .count()
        .where(f"count >= {_min_shared_keys(bounds.groups('size'))}")
    )
    candidates = materialize(
        lookup_join(
            token_sets, materialize(eligible_lines.select("line")), ["line"]
        ).drop("prefix")
    )

    # Only candidate lines are needed from here on. Assign them new ids that increase in corpus order.
    sorted_candidates = candidates.orderBy(
        "document.doc_id", "document.text_hash", "line_no"
    )
    locations = materialize(
        sorted_candidates.selectExpr(
            "line", "document", "line_no", "monotonically_increasing_id() AS turn"
        )
    )
    tokens = _fetch_tokens(
        texts, locations.selectExpr("turn AS line", "document", "line_no")
    )
    keys = (
        lookup_join(candidate_keys, locations.select("line", "turn"), ["line"])
        .drop("line")
        .withColumnRenamed("turn", "line")
    )

    leaders = keys.groupBy("key").agg(F.min("line").alias("earlier"))
    followers = materialize(skew.join(keys, leaders).where("line > earlier"))
    comparisons = materialize(_compare(followers, tokens, bounds))
    matched = materialize(comparisons.where("is_match").select("line").distinct())
    unmatched = materialize(lookup_join(followers, matched, ["line"], "left_anti"))
    duplicate_ids = matched.union(
        _match_earlier_lines(unmatched, followers, comparisons, tokens, skew, bounds)
    ).toDF("turn")
    return materialize(
        locations.join(duplicate_ids, "turn", "left_semi").select("line")
    )


def _filter_candidate_keys(
    keys: DataFrame, skew: Skew, bounds: _JaccardBounds
) -> DataFrame:
    """Keep key rows that pass the filters against another line. Hot keys bypass the self-join and are always kept."""
    # This is the largest shuffle, so pack two small integers into one field and unpack them in the join condition.
    packed = keys.selectExpr(
        "key", "parity", "line", "shiftleft(bigint(rest), 32) | size AS sizes"
    )
    cold_keys = packed.where(~skew.is_hot)
    size_template = "int({0}sizes & 2147483647)"
    rest_template = "int(shiftright({0}sizes, 32))"
    join_condition = F.expr("a.key = b.key AND a.line != b.line") & bounds.plausible(
        size_template, rest_template
    )
    candidates = (
        cold_keys.alias("a")
        .join(cold_keys.alias("b"), join_condition, "left_semi")
        .union(packed.where(skew.is_hot))
    )
    return candidates.selectExpr(
        "key",
        "parity",
        "line",
        f"{size_template.format('')} AS size",
        f"{rest_template.format('')} AS rest",
    )


def _fetch_tokens(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the full token set of each ``line`` in ``locations`` as 64-bit hashes."""
    locations_by_doc = locations.groupBy("document").agg(
        F.collect_list(F.struct("line", "line_no")).alias("wanted")
    )
    joined = texts.join(
        F.broadcast(locations_by_doc) if can_broadcast(locations) else locations_by_doc,
        "document",
    )
    lines_expr = "inline(transform(wanted, place -> struct(place.line AS line, lines[place.line_no] AS content)))"
    lines = with_pushdown_barrier(
        joined.select("wanted", _split_lines().alias("lines")), "lines"
    ).selectExpr(lines_expr)
    words = F.split("content", " ")
    token_hashes = F.array_except(
        F.transform(words, lambda word: F.xxhash64(word)),
        F.array(F.xxhash64(F.lit(""))),
    )
    tokens = materialize(lines.select("line", token_hashes.alias("tokens")))
    has_duplicates = tokens.count() > locations.count()
    return materialize(tokens.dropDuplicates(["line"])) if has_duplicates else tokens


def _compare(pairs: DataFrame, tokens: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Verify each ``line`` against an ``earlier`` one, and keep their symmetric ``difference`` if it is small."""
    with_left_tokens = (
        pairs.select("line", "earlier").distinct().join(tokens, "line").alias("a")
    )
    joined = with_left_tokens.join(
        tokens.alias("b"), F.expr("a.earlier = b.line")
    ).selectExpr("a.*", "b.tokens AS others", "array_except(a.tokens, b.tokens) AS own")
    distance = "2 * size(own) + size(others) - size(tokens)"
    return with_pushdown_barrier(joined, "own").selectExpr(
        "line",
        "earlier",
        f"{distance} <= {bounds.distance('size(tokens)', 'size(others)')} AS is_match",
        f"if({distance} <= {_MAX_INLINE_TOKENS}, concat(own, array_except(others, tokens)), NULL) AS difference",
    )


def _match_earlier_lines(
    probes: DataFrame,
    followers: DataFrame,
    comparisons: DataFrame,
    tokens: DataFrame,
    skew: Skew,
    bounds: _JaccardBounds,
) -> DataFrame:
    """Return the probe lines that match an earlier follower of a shared key. Hot keys are salted on the target side."""
    last_probe_by_key = probes.groupBy("key").agg(F.max("line").alias("last_seeker"))
    targets = lookup_join(followers, last_probe_by_key, ["key"]).where(
        "line < last_seeker"
    )
    num_salts = F.when(skew.is_hot, skew.pieces).otherwise(1)
    probes = probes.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    targets = targets.withColumn("salt", F.pmod(F.hash("line"), num_salts))
    a = materialize(probes.join(comparisons, ["line", "earlier"])).alias("a")
    b = materialize(targets.join(comparisons, ["line", "earlier"])).alias("b")
    join_condition = F.expr("a.key = b.key AND a.salt = b.salt AND a.line > b.line")

    # The symmetric difference of two lines equals that of their differences from the key's leader. When both are
    # stored inline, the semi join verifies directly, stops at a line's first match and emits no pairs.
    distance = "size(a.difference) + size(b.difference) - 2 * size(array_intersect(a.difference, b.difference))"
    has_inline_diffs = F.expr("a.difference IS NOT NULL AND b.difference IS NOT NULL")
    is_match = F.expr(f"{distance} <= {bounds.distance('a.size', 'b.size')}")
    inline_matches = a.join(
        b,
        join_condition & bounds.plausible() & has_inline_diffs & is_match,
        "left_semi",
    )

    candidates = a.join(b, join_condition & ~has_inline_diffs & bounds.plausible())
    pairs = materialize(candidates.selectExpr("a.line", "b.line AS earlier").distinct())
    paired_lines = pairs.selectExpr("explode(array(line, earlier)) AS line").distinct()
    verified = _compare(
        pairs, lookup_join(tokens, paired_lines, ["line"], "left_semi"), bounds
    )
    return inline_matches.select("line").union(
        verified.where("is_match").select("line")
    )


def _rebuild_texts(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the ``line_no`` values in ``retained_lines``."""
    # Spark aggregates bitmasks far faster than lists, so only the few masks per document are collected into a list.
    partitioned = retained_lines.select("document.*", "line_no").repartition(
        "doc_id", "text_hash"
    )
    masks = partitioned.groupBy(
        "doc_id", "text_hash", F.expr("line_no - line_no % 64 AS first")
    ).agg(
        F.expr("bit_or(shiftleft(1L, line_no)) AS mask"), F.max("line_no").alias("last")
    )
    line_numbers = F.expr(
        "filter(sequence(first, last), number -> shiftright(mask, number) & 1 = 1)"
    )
    retained_by_doc = masks.groupBy(
        F.struct("doc_id", "text_hash").alias("document")
    ).agg(F.collect_list(line_numbers).alias("kept"))

    keyed_docs = docs.drop("n_lines", "n_removed").select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    split_docs = keyed_docs.join(retained_by_doc, "document", "left").select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.coalesce(F.flatten("kept"), F.array()).alias("kept"),
    )
    whitespace = F.lit(f" {_OTHER_WHITESPACE}")
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(F.ltrim(line, whitespace) == "", i))
    )
    text = F.expr(
        r"array_join(transform(sort_array(concat(kept, blank)), number -> lines[number]), '\n')"
    )
    rebuilt = split_docs.withColumn("blank", blank_indices).select(
        F.col("row").withField("text", text).alias("row"),
        F.expr("bigint(coalesce(array_size(lines) - array_size(blank), 0)) AS n_lines"),
        "kept",
    )
    return rebuilt.selectExpr("row.*", "n_lines", "n_lines - size(kept) AS n_removed")
