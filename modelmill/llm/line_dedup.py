"""Remove lines that are near-duplicates of an earlier line in the corpus, using an exact set-similarity join.

Candidate filtering follows Xiao, Wang, Lin and Yu (2008). Only built-in DataFrame and SQL functions are used.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelmill.functions.sql import aggregate, quoted, with_columns
from modelmill.llm.expressions import let, normalise_whitespace, unique_column_name
from modelmill.operators.joins import Lookup
from modelmill.workspace import (
    SHUFFLE_CLEANUP_CONF,
    Scratch,
    cached,
    checkpoint,
    run_in_parallel,
    using_settings,
    checkpoint_to_parquet,
)

# Each word toggles one bit of a signature. In addition to the full signature, long lines get signatures for subsets
# of their words, selected by these hash bitmasks. Together they form a 128- or 256-bit bitmap.
_SUBSETS = {"half": 64, "other_half": 128, "quarter": 192}
_DIGEST_COLUMNS = ("set_no", "checksum")
_SUMMARY_COLUMNS = ("size", "signature", *_SUBSETS)
# A 64-bit signature is only selective when the allowed difference between similar lines is well below 32 words.
_TOLERANCE_PER_SIGNATURE = 20
_DEDUP_CONF = {
    **SHUFFLE_CLEANUP_CONF,
    # Spark disables this to guard against correlated subqueries. The frequency sketch subquery is uncorrelated.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
}
# A token is a word hash of this many bits, prefixed with five bits for the word's frequency level.
_HASH_BITS = 26
# Sized so that all counters fit in Spark's first-level aggregation hash map.
_COUNTING_CONF = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20"}
# Tokens with at most this many candidates use a plain all-pairs comparison.
_HOT_TOKEN_THRESHOLD = 4
# A token with more postings than this is *hot*: its postings are split into blocks, and each task compares two blocks.
BLOCK_POSTINGS = 4096


def dedup_lines(
    documents: DataFrame,
    min_jaccard: float = 0.8,
    counters: int = 1 << 20,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every line whose word set has a Jaccard similarity of at least ``min_jaccard`` with an earlier line.

    Lines are split on line feeds and ordered by key, then by position. An earlier line counts as a match even if it
    is itself removed. Words are split on ASCII whitespace and are case-sensitive. Corpus-wide word frequencies are
    estimated with ``counters`` hash buckets, rounded up to a power of two. This affects performance, never the result.

    The text column is replaced, and ``n_lines`` and ``n_removed_lines`` are added, overwriting any existing columns
    with those names. All rows, other columns, blank lines and null texts are preserved. Lines are compared in full,
    regardless of length. Null keys sort first. Rows that share a key are ordered by text hash; rows with the same key
    and text are treated as one document and get the same result. Empty input produces empty output.

    The search runs eagerly and temporarily overrides a few of the session's SQL settings.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard lies above 0 and up to 1")
    threshold = Fraction(str(min_jaccard))
    text_col = quoted(text)
    document_expr = f"struct({quoted(key)} AS id, xxhash64({text_col}) AS text_hash)"
    texts = documents.selectExpr(f"{document_expr} AS document", f"{text_col} AS text")
    document_col = unique_column_name(documents, "document")
    removed_col = unique_column_name(documents, "removed")

    spark = documents.sparkSession
    with Scratch(spark) as scratch, using_settings(spark, _DEDUP_CONF), cached(
        _hash_lines(texts)
    ) as hashed_lines:
        duplicates = _find_duplicate_lines(
            hashed_lines, texts, threshold, 1 << (counters - 1).bit_length()
        )
        duplicates = duplicates.selectExpr(
            f"place.document AS {document_col}", "place.line_no"
        )
        removals = scratch.keep(
            aggregate(
                duplicates, [document_col], f"collect_set(line_no) AS {removed_col}"
            )
        )

    joined = Lookup.of(removals).attach(
        with_columns(documents, **{document_col: document_expr}), [document_col], "left"
    )
    lines = f"split({text_col}, '\\n')"
    retained_lines = let(
        "lines",
        lines,
        f"transform(array_except(sequence(0, size(lines) - 1), {removed_col}), n -> lines[n])",
    )
    output_exprs = {
        text: f"IF({removed_col} IS NULL, {text_col}, array_join({retained_lines}, '\\n'))",
        "n_lines": f"bigint(coalesce(array_size({lines}), 0))",
        "n_removed_lines": f"bigint(coalesce(array_size({removed_col}), 0))",
    }
    return with_columns(joined, **output_exprs).drop(document_col, removed_col)


def _find_duplicate_lines(
    lines: DataFrame, texts: DataFrame, threshold: Fraction, counters: int
) -> DataFrame:
    """Return the location (``place``) of each line to remove. Only first occurrences enter the similarity join."""
    counts = aggregate(
        lines,
        _DIGEST_COLUMNS,
        "count(*) AS copies",
        "min(place.document.id) AS first_id",
    )
    exact_duplicates = Lookup.of(counts.filter("copies > 1")).attach(
        lines.select(*_DIGEST_COLUMNS, "place"), _DIGEST_COLUMNS
    )
    # min() over structs requires a sort, so first filter to the rows with the lowest key or a null key.
    first_candidates = exact_duplicates.filter(
        "(place.document.id > first_id) IS NOT TRUE"
    )
    first_occurrences = Lookup.of(
        aggregate(first_candidates, [*_DIGEST_COLUMNS, "copies"], "min(place) AS first")
    )
    joined = first_occurrences.attach(lines, _DIGEST_COLUMNS, "left")
    word_sets = with_columns(
        joined.filter("first IS NULL OR place = first"), copies="coalesce(copies, 1)"
    )
    postings = _build_prefix_postings(word_sets, threshold, counters)
    return (
        joined.filter("place != first")
        .select("place")
        .union(_find_near_duplicate_sets(postings, word_sets, texts, threshold))
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return the location, two-part digest and distinct word hashes of each non-blank line.

    Words are deduplicated by 64-bit hash before the hashes are truncated. Words that collide after truncation are
    all retained, so truncation can only add candidates.
    """
    word_hashes = "array_except(transform(split(line, ' '), word -> xxhash64(word)), array(xxhash64('')))"
    lines = texts.selectExpr(
        "document",
        f"posexplode(split({normalise_whitespace('text')}, '\\n')) AS (line_no, line)",
    )
    return lines.filter("ltrim(line) != ''").selectExpr(
        "struct(document, line_no) AS place",
        "xxhash64(line) AS set_no",
        "hash(line) AS checksum",
        f"transform({word_hashes}, word -> int(shiftrightunsigned(word, {64 - _HASH_BITS}))) AS words",
    )


def _build_frequency_sketch(word_sets: DataFrame, counters: int) -> Column:
    """Build an array with one byte per word hash bucket, holding log2(count + 1)."""
    spark = word_sets.sparkSession
    all_slots = spark.range(counters, numPartitions=1).selectExpr("array(int(id))")
    # Union before exploding, so that words are counted in a single codegen loop and never materialised as rows.
    words = (
        word_sets.select("words").union(all_slots).selectExpr("explode(words) AS word")
    )
    slots = words.selectExpr(f"word & {counters - 1} AS slot")
    slot_levels = aggregate(slots, ["slot"], "least(31, int(log2(count(*)))) AS level")
    sketch = slot_levels.selectExpr(
        "transform(sort_array(collect_list(slot * 32L + level)), one -> tinyint(one & 31))"
    )
    with using_settings(spark, _COUNTING_CONF):
        return checkpoint(sketch).scalar()


def _build_prefix_postings(
    word_sets: DataFrame, threshold: Fraction, counters: int
) -> DataFrame:
    """Build one row per ``token`` in each set's rarest-first prefix, with its ``position`` and the set's summary."""
    frequency_levels = _build_frequency_sketch(word_sets, counters)

    def to_token(word: Column) -> Column:
        """Prefix a word hash with its frequency level so rare words sort first. Non-nullable elements sort faster."""
        return F.coalesce(
            F.shiftleft(
                frequency_levels[word.bitwiseAND(counters - 1)], _HASH_BITS
            ).bitwiseOR(word),
            F.lit(0),
        )

    def build_signature(words: str) -> str:
        return f"aggregate({words}, 0L, (bits, word) -> bits ^ shiftleft(1L, word))"

    def build_subset_signature(name: str) -> str:
        size_cutoff = (
            _TOLERANCE_PER_SIGNATURE
            * (1 if name == "half" else 2)
            * num
            // max(1, denom - num)
        )
        subset = f"filter(words, word -> word & {_SUBSETS[name]} = {_SUBSETS[name]})"
        return f"IF(size(words) > {size_cutoff}, {build_signature(subset)}, NULL) AS {name}"

    num, denom = threshold.as_integer_ratio()
    summaries = word_sets.withColumn(
        "tokens", F.sort_array(F.transform("words", to_token))
    ).selectExpr(
        "set_no",
        "size(words) AS size",
        "int(2 * ln(size(words))) AS band",
        f"{build_signature('words')} AS signature",
        *map(build_subset_signature, _SUBSETS),
        f"slice(tokens, 1, int(size(words) * {denom - num}L DIV {denom}) + 1) AS prefix",
    )
    postings = checkpoint(summaries).selectExpr(
        "set_no", *_SUMMARY_COLUMNS, "band", "posexplode(prefix) AS (position, token)"
    )
    # Replicate each posting to every size band from its set's own up to that of the largest match its position allows.
    max_match_size = f"(size - position) * {denom + num}L DIV {num} - size"
    last_band = f"IF({max_match_size} > size, int(2 * ln({max_match_size})), band)"
    banded = with_columns(postings, band=f"explode(sequence(band, {last_band}))")
    return with_columns(banded, token="hash(token, band)").drop("band")


def _candidate_pair_condition(threshold: Fraction) -> Column:
    """Build the join condition on postings ``x`` and ``y``. Similar sets satisfy it at their rarest shared token."""
    num, denom = threshold.as_integer_ratio()
    prefix_filter = "x.token = y.token AND x.set_no != y.set_no"
    length_filter = (
        f"least(x.size, y.size) * {denom}L >= greatest(x.size, y.size) * {num}L"
    )
    positional_filter = f"least(x.size - x.position, y.size - y.position) * {denom + num}L >= (x.size + y.size) * {num}L"

    # Across the signatures of disjoint subsets, each differing bit implies a word that occurs in only one of the lines.
    full_xor, half_xor, other_half_xor, quarter_xor = (
        f"x.{name} ^ y.{name}" for name in _SUMMARY_COLUMNS[1:]
    )
    quarters = [
        quarter_xor,
        f"{half_xor} ^ {quarter_xor}",
        f"{other_half_xor} ^ {quarter_xor}",
        f"{full_xor} ^ {half_xor} ^ {other_half_xor} ^ {quarter_xor}",
    ]
    halves = [half_xor, f"{full_xor} ^ {half_xor}"]
    hamming_distances = (
        " + ".join(f"bit_count({bits})" for bits in parts)
        for parts in ([full_xor], halves, quarters)
    )
    bitmap_filters = (
        f"(({distance}) * {denom + num}L > (x.size + y.size) * {denom - num}L) IS NOT TRUE"
        for distance in hamming_distances
    )
    # The loosest bound, which assumes the largest possible match, goes first: it is cheapest and prunes the most pairs.
    prefilter = f"bit_count({full_xor}) * {num}L <= x.size * {denom - num}L"
    return F.expr(
        " AND ".join(
            [
                prefilter,
                length_filter,
                positional_filter,
                *bitmap_filters,
                prefix_filter,
            ]
        )
    )


def _find_near_duplicate_sets(
    postings: DataFrame, word_sets: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the location of each set that is similar to an earlier one.

    One match is sufficient, so the pairs within a cluster of similar lines are never fully enumerated. A semi-join
    finds the postings that have at least one candidate. For tokens with many candidates, postings are first compared
    with the token's earliest and most duplicated sets. Only those still unmatched are compared with all the others.
    """
    spark = word_sets.sparkSession
    candidate_condition = _candidate_pair_condition(threshold)
    hot = _estimate_hot_tokens(postings)
    candidate_postings = _filter_candidate_postings(postings, hot, candidate_condition)
    candidate_sets = Lookup.of(candidate_postings.select("set_no").distinct())
    candidate_sets = checkpoint(
        candidate_sets.attach(
            word_sets.select("set_no", "place", "copies"), ["set_no"], even=True
        )
    )
    candidates = checkpoint(candidate_postings.join(candidate_sets, "set_no"))
    frequent_tokens = aggregate(
        candidate_postings, ["token"], f"count(*) > {_HOT_TOKEN_THRESHOLD} AS crowded"
    ).filter("crowded")
    frequent_tokens, line_texts = run_in_parallel(
        spark,
        lambda: Lookup.of(frequent_tokens),
        lambda: _fetch_line_texts(candidate_sets, texts),
    )
    flagged = frequent_tokens.attach(candidates, ["token"], "left")
    frequent_postings = checkpoint(flagged.filter("crowded").drop("crowded"))
    first_pass_postings = (
        flagged.filter("crowded IS NULL")
        .drop("crowded", "copies")
        .unionByName(_select_representative_postings(frequent_postings))
    )

    def find_matches(later: DataFrame, earlier: DataFrame) -> DataFrame:
        num, denom = threshold.as_integer_ratio()
        pairs = later.alias("x").join(
            earlier.alias("y"), candidate_condition & F.expr("y.place < x.place")
        )
        pairs = pairs.selectExpr(
            "x.set_no", "x.place", "y.set_no AS other_no"
        ).distinct()
        pairs_with_text = pairs.join(line_texts, "set_no").join(
            line_texts.toDF("other_no", "other_line", "other_size"), "other_no"
        )
        overlap = "size(array_remove(array_intersect(split(line, ' '), split(other_line, ' ')), ''))"
        return pairs_with_text.filter(
            f"{overlap} * {denom + num}L >= (size + other_size) * {num}L"
        ).select("set_no", "place")

    first_pass_matches = checkpoint(find_matches(candidates, first_pass_postings))
    return first_pass_matches.union(
        find_matches(
            *_in_tiles(
                frequent_postings.join(first_pass_matches, "set_no", "anti"),
                frequent_postings,
                hot,
            )
        )
    ).select("place")


def _estimate_hot_tokens(postings: DataFrame) -> Lookup:
    """Estimate the number of ``blocks`` per hot token from a sample of sets. This only affects work distribution."""
    sampling_factor = max(1, BLOCK_POSTINGS // 32)
    blocks_expr = (
        f"int(ceil(count(*) * {sampling_factor} / {BLOCK_POSTINGS})) AS blocks"
    )
    counts = aggregate(
        postings.filter(f"pmod(shiftright(set_no, 32), {sampling_factor}) = 0"),
        ["token"],
        blocks_expr,
    )
    return Lookup.of(counts.filter("blocks > 1"), likely_small=True)


def _filter_candidate_postings(
    postings: DataFrame, hot: Lookup, candidate_condition: Column
) -> DataFrame:
    """Return the postings that form a candidate pair with at least one other posting.

    Hot-token postings are first compared within their own block, which resolves large clusters in linear time.
    """

    def semi_join(some: DataFrame, others: DataFrame, condition: Column) -> DataFrame:
        return some.alias("x").join(others.alias("y").hint("merge"), condition, "semi")

    if not hot.row_count:
        return checkpoint(semi_join(postings, postings, candidate_condition))
    block_expr = "coalesce(int(pmod(set_no, blocks)), 0)"
    salted = with_columns(
        hot.attach(postings, ["token"], "left"), block=block_expr
    ).drop("blocks")
    same_block_matches = checkpoint(
        semi_join(
            salted, salted, candidate_condition & F.expr("x.block = y.block")
        ).drop("block")
    )
    hot_postings = checkpoint(hot.attach(postings, ["token"]).drop("blocks"))
    unmatched = checkpoint(
        with_columns(
            hot_postings.join(
                same_block_matches, ["set_no", "token", "position"], "anti"
            ),
            own_token="token",
        )
    )
    cross_block_matches = with_columns(
        semi_join(*_in_tiles(unmatched, hot_postings, hot), candidate_condition),
        token="own_token",
    )
    return checkpoint_to_parquet(
        same_block_matches.union(
            cross_block_matches.select(same_block_matches.columns).distinct()
        )
    )


def _in_tiles(
    some: DataFrame, others: DataFrame, hot: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot tokens on both sides of a join, so that each pair of blocks (a tile) gets its own join key."""
    if not hot.row_count:
        return some, others
    left_blocks_expr = f"int(ceil(count(*) / {BLOCK_POSTINGS})) AS own_blocks"
    hot_token_rows = (
        hot.attach(some, ["token"]).select("token", "blocks").union(hot.table)
    )
    block_counts = Lookup.of(
        aggregate(hot_token_rows, ["token", "blocks"], left_blocks_expr),
        likely_small=True,
    )

    def salt_tokens(
        df: DataFrame, blocks_col: str, other_blocks_col: str, salt_cols: str
    ) -> DataFrame:
        with_counts = block_counts.attach(df, ["token"], "left").fillna(
            1, [blocks_col, other_blocks_col]
        )
        replicated = with_columns(
            with_counts,
            here=f"int(pmod(set_no, {blocks_col}))",
            there=f"explode(sequence(0, {other_blocks_col} - 1))",
        )
        return with_columns(replicated, token=f"hash(token, {salt_cols})").select(
            df.columns
        )

    return salt_tokens(some, "own_blocks", "blocks", "here, there"), salt_tokens(
        others, "blocks", "own_blocks", "there, here"
    )


def _select_representative_postings(postings: DataFrame) -> DataFrame:
    """Select the postings of each token's earliest and most duplicated sets. Per-field aggregation avoids a sort."""

    def build_posting_struct(agg_template: str) -> str:
        document = f"struct({agg_template % 'place.document.id'} AS id, {agg_template % 'place.document.text_hash'} AS text_hash)"
        fields = ", ".join(
            f"{agg_template % name} AS {name}"
            for name in ("set_no", *_SUMMARY_COLUMNS, "position")
        )
        return f"struct({fields}, struct({document} AS document, {agg_template % 'place.line_no'} AS line_no) AS place)"

    representatives = f"array({build_posting_struct('min_by(%s, place.document.id)')}, {build_posting_struct('max_by(%s, copies)')}) AS leaders"
    distinct_representatives = (
        "slice(leaders, 1, IF(leaders[0].set_no = leaders[1].set_no, 1, 2))"
    )
    return aggregate(postings, ["token"], representatives).selectExpr(
        "token", f"inline({distinct_representatives})"
    )


def _fetch_line_texts(word_sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each set's ``line`` and ``size`` from the source texts, so that verification does not rely on hashes."""
    locations = word_sets.selectExpr(
        "place.document", "struct(place.line_no, set_no) AS line"
    )
    requested_lines = Lookup.of(
        aggregate(locations, ["document"], "collect_list(line) AS wanted")
    )
    extract_expr = (
        "transform(wanted, one -> struct(one.set_no, lines[one.line_no] AS line))"
    )
    rows_expr = let("lines", "split(text, '\\n')", extract_expr)
    lines = requested_lines.attach(texts, ["document"]).selectExpr(
        f"inline({rows_expr})"
    )
    normalised = with_columns(lines, line=normalise_whitespace("line"))
    return checkpoint(
        with_columns(normalised, size="size(array_except(split(line, ' '), array('')))")
    )
