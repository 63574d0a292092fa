"""Benchmark contamination detection with SimHash, using only built-in Spark functions.

1. Slide a shingle-length window over each document, one word at a time. For each item, index enough
   shingles that the rest cannot reach the similarity threshold (prefix filtering). Every match
   therefore contains an unmodified indexed window, regardless of its position or edits.
2. Fingerprint each window as the bitwise majority of its word bigram hashes (SimHash). With
   unigrams, a few common words would dominate and unrelated windows would often hash similarly.
3. Split fingerprints into blocks. If two are within Hamming distance `radius`, some block differs
   in at most `radius // n_blocks` bits. Items are indexed under every such variant of every block,
   so an equi-join finds all fingerprints within the radius (multi-index hashing).
4. Verify every item-length passage around a candidate by the weighted Jaccard similarity between
   its shingles and the item's, and keep the highest score.

The corpus is scanned but never shuffled: only candidate matches leave the scan task.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    upper,
    xxhash64,
)

from gridframe.functions.sql import sql_list, aliased_columns
from gridframe.llm.texts import text_key, join_results_by_key
from gridframe.operators.groups import MAX_BROADCAST_ROWS, with_salted_aggregates
from gridframe.runtime import as_table, repartition_for_compute
from gridframe.sources.scratch import ScratchSpace

# One less than a power of two, so the most significant bit of the count gives the majority. Longer
# shingles are looked up by their prefix and then verified in full.
_MAX_WINDOW = 63
_VOTES_PER_METHOD = 21


@dataclass(frozen=True)
class SimHashSearch:
    """Match criteria and search settings for finding benchmark items in documents.

    `max_index_rows` limits the size of the broadcast index. A larger index is processed in
    multiple batches, with the same result.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 9
    n_blocks: int = 5
    max_index_rows: int = MAX_BROADCAST_ROWS

    def __post_init__(self) -> None:
        if not (2 <= self.n_blocks <= 16 and 0 <= self.radius < 3 * self.n_blocks):
            raise ValueError(
                "n_blocks must lie in 2..16, and radius below three times that"
            )
        if not 0 < self.min_similarity <= 1 or self.shingle_words < 1:
            raise ValueError(
                "min_similarity must lie in (0, 1], and shingle_words be positive"
            )

    def probes(self, fingerprints: DataFrame) -> DataFrame:
        """Explode each (`width`, `fingerprint`) row into one row per block, keyed by `slot`."""
        slots = [
            self._slot(block, low, high)
            for block, (low, high) in enumerate(self._blocks)
        ]
        return fingerprints.withColumn("slot", explode(array(*slots)))

    def index(self, fingerprints: DataFrame) -> DataFrame:
        """Explode each row into enough `slot` join keys to match every probe within the radius."""
        variants = []
        for block, (low, high) in enumerate(self._blocks):
            n_flips = range(self.radius // self.n_blocks + 1)
            bit_flips = (
                bits for n in n_flips for bits in combinations(range(high - low), n)
            )
            masks = ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in bit_flips)
            slot = self._slot(block, low, high).alias("slot")
            variants.append(struct(slot, expr(f"array({masks})").alias("masks")))
        blocks = fingerprints.select("*", inline(array(*variants)))
        exploded_df = blocks.selectExpr("*", "explode(masks) AS mask")
        return exploded_df.selectExpr(*fingerprints.columns, "slot ^ mask AS slot")

    @property
    def _blocks(self) -> list[tuple[int, int]]:
        return list(
            pairwise(64 * block // self.n_blocks for block in range(self.n_blocks + 1))
        )

    def _slot(self, block: int, low: int, high: int) -> Column:
        table_id = f"bigint(width * {self.n_blocks} + {block})"
        bits = f"shiftrightunsigned(fingerprint, {low}) & {(1 << (high - low)) - 1}L"
        return expr(
            f"shiftleft({table_id}, {math.ceil(64 / self.n_blocks)}) | ({bits})"
        )


def with_contamination(
    docs: DataFrame, items: DataFrame, search: SimHashSearch = SimHashSearch()
) -> DataFrame:
    """Flag documents that contain a match for any of the benchmark `items` (`item_id`, `text`).

    Adds `contaminated`, the sorted matching `item_ids`, and the highest match `similarity` (0 if
    there is no match). Words are uppercased runs of letters and digits, so matching ignores
    punctuation, whitespace and case. Shingles are weighted by inverse frequency across items.

    A match is any item-length passage, or an entire shorter text, that meets the similarity
    threshold. It may be truncated by the start or end of the text, provided at least one of its
    shingles is in the same position as in the item.

    Text that is null or has no words never matches. Duplicate items count once, and duplicate
    documents each get the result. An item with a null id flags documents but is not in `item_ids`.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        items = scratch.table(_shingle_items(items, search))
        n_items = items.count()
        shingles = scratch.table(_rank_shingles(items, n_items, search))
        tokenized_df = docs.select(text_key().alias("key"), _words())
        candidates = _find_candidates(
            scratch, tokenized_df, shingles.filter("is_indexed"), search
        )
        # Verify each distinct candidate once; a salted aggregation propagates the result back.
        passages = _extract_passages(candidates.drop("key").distinct(), items, shingles)
        matches = _verify_passages(passages, shingles, n_items, search)
        union_df = candidates.select("key", "find").unionByName(
            matches, allowMissingColumns=True
        )
        aggregates = {"copied": "max(item_id)", "closeness": "max(similarity)"}
        results = as_table(
            with_salted_aggregates(
                union_df, ["find"], "key", having="closeness > 0", **aggregates
            )
            .filter("key IS NOT NULL")
            .groupBy("key")
            .agg(
                lit(True).alias("contaminated"),
                sort_array(collect_set("copied")).alias("item_ids"),
                F.max("closeness").alias("similarity"),
            )
        )
    defaults = {"contaminated": lit(False), "item_ids": array(), "similarity": lit(0.0)}
    flagged_df = join_results_by_key(docs, results, array="item_ids")
    return flagged_df.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def with_fingerprint(windows: DataFrame, max_width: int = _MAX_WINDOW) -> DataFrame:
    """Replace `voters` (one hash per word of a `width`-word window) with a SimHash `fingerprint`.

    Full adders count the set bits in all 64 positions in parallel. The most significant bit of each
    count gives the majority for that position.
    """
    others = sql_list(name for name in windows.columns if name != "voters")
    df = windows.selectExpr(
        f"if(width > 0, struct({others}), NULL) AS others", "voters"
    )
    # The columns still to be summed for each binary digit of the counts.
    digits = [[] for _ in range(max_width.bit_length())]
    for positions in batched(range(2 ** len(digits) - 1), _VOTES_PER_METHOD):
        # Spark codegen starts a new JVM method only at a projection that uses every input twice.
        # The JIT skips methods that are too long or have too many arguments, so batch the votes.
        digits = [[f"{column} | {column}" for column in terms] for terms in digits]
        # Pad beyond the window with alternating all-zero and all-one votes, which cancel out.
        digits[0] += [f"coalesce(get(voters, {i}), {-(i % 2)}L)" for i in positions]
        df, digits = _project_terms(df, digits, others="coalesce(others, others)")
        while any(len(terms) >= 3 for terms in digits):
            df, digits = _project_terms(df, _carry_save_add(digits))
    return df.selectExpr("others.*", f"{digits[-1][0]} AS fingerprint")


def _carry_save_add(digits: list[list[str]]) -> list[list[str]]:
    """Apply full adders, reducing every three terms of a digit to a sum and a carry to the next."""
    reduced = [terms[len(terms) // 3 * 3 :] for terms in digits]
    for bit, terms in enumerate(digits):
        for a, b, c in zip(terms[0::3], terms[1::3], terms[2::3]):
            reduced[bit].append(f"{a} ^ {b} ^ {c}")
            reduced[bit + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
    return reduced


def _project_terms(
    df: DataFrame, digits: list[list[str]], others: str = "others"
) -> tuple[DataFrame, list[list[str]]]:
    """Project each term as a column; return the DataFrame and the column names grouped by digit."""
    names = [
        [f"bits_{bit}_{n}" for n in range(len(terms))]
        for bit, terms in enumerate(digits)
    ]
    columns = dict(zip(chain(*names), chain(*digits), strict=True))
    return df.select("voters", *aliased_columns(others=others, **columns)), names


def _words() -> Column:
    words = regexp_extract_all(upper("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return words.alias("words")


def _hashes() -> Column:
    bigram_hashes = "transform(words, (word, at) -> xxhash64(word, get(words, at + 1)))"
    return expr(bigram_hashes).alias("hashes")


def _with_bigram_hashes(windows: DataFrame) -> DataFrame:
    """Replace `hashes` with the window's bigram hashes, pairing its last word with its first."""
    wraparound_hash = "xxhash64(words[start + width - 1], words[start])"
    window_hashes = (
        f"concat(slice(hashes, start + 1, width - 1), array({wraparound_hash}))"
    )
    return windows.selectExpr("*", f"{window_hashes} AS voters").drop("hashes")


def _shingles(words: str) -> str:
    """Build SQL for all `span`-word shingles, in order. Shorter input yields a single shingle."""
    starts = f"sequence(1, greatest(size({words}) - span + 1, 1))"
    return f"transform({starts}, at -> array_join(slice({words}, at, span), ' '))"


def _shingle_weight(n_items: int) -> str:
    """Build SQL for an IDF weight from `n_holders`. Integer weights make sums order-independent."""
    return f"bigint(1e6 * ln(1 + {n_items} / coalesce(n_holders, 1)))"


def _shingle_items(items: DataFrame, search: SimHashSearch) -> DataFrame:
    """Deduplicate items and compute their `expected` shingles of `span` words each."""
    tokenized_df = (
        items.select("item_id", _words()).filter("size(words) > 0").distinct()
    )
    span_df = tokenized_df.selectExpr(
        "*", f"least(size(words), {search.shingle_words}) AS span"
    )
    return span_df.selectExpr(
        "xxhash64(item_id, words) AS item",
        "item_id",
        "size(words) AS n_words",
        "span",
        f"{_shingles('words')} AS expected",
    )


def _rank_shingles(items: DataFrame, n_items: int, search: SimHashSearch) -> DataFrame:
    """Return each item's distinct shingles, with the number of items that contain each one.

    A match covers at least `min_similarity` of its item's total weight. It must therefore contain
    an `is_indexed` shingle, and at least as many of the item's shingles as are marked `is_counted`.
    """
    item_shingles = items.selectExpr(
        "item",
        "n_words",
        f"least(span, {_MAX_WINDOW}) AS width",
        "explode(array_distinct(expected)) AS shingle",
    )
    frequencies = item_shingles.groupBy("shingle").agg(count("*").alias("n_holders"))
    weight = _shingle_weight(n_items)
    total = f"sum({weight}) OVER (PARTITION BY item)"
    # Break weight ties by length, since longer shingles are less likely to occur by chance.
    window_spec = "PARTITION BY item ORDER BY n_holders, length(shingle) DESC, shingle"
    preceding_weight = f"(sum({weight}) OVER ({window_spec}) - {weight})"
    return item_shingles.join(frequencies, "shingle").selectExpr(
        "*",
        f"({total} - {preceding_weight}) / {total} >= {search.min_similarity}D AS is_indexed",
        f"{preceding_weight} / {total} < {search.min_similarity}D AS is_counted",
    )


def _find_candidates(
    scratch: ScratchSpace, docs: DataFrame, shingles: DataFrame, search: SimHashSearch
) -> DataFrame:
    """Find candidate matches between a document (`key`) and an `item` by fingerprint distance.

    `stretch` holds the surrounding context: three times the item's length, clipped to the bounds
    of the text. `n_missing` is the number of words clipped at the start.
    """
    # Only items shorter than a shingle introduce additional widths.
    widths = [width for (width,) in shingles.select("width").distinct().collect()] or [
        1
    ]
    tokenized_df = shingles.selectExpr(
        "item", "n_words", "width", "split(shingle, ' ') AS words"
    )
    item_windows = tokenized_df.select("*", _hashes(), lit(0).alias("start"))
    entries = search.index(
        with_fingerprint(_with_bigram_hashes(item_windows), max(widths))
    )
    index_df = scratch.table(
        entries.selectExpr("slot", "item", "n_words", "fingerprint AS item_fingerprint")
    )

    windows = (
        docs.select("*", _hashes())
        .withColumn("width", explode(lit(widths)))
        .filter("size(hashes) >= width")
        .selectExpr("*", "explode(sequence(0, size(hashes) - width)) AS start")
    )
    probes = search.probes(with_fingerprint(_with_bigram_hashes(windows), max(widths)))

    # Align contexts to multiples of the item length so a match's windows share one or two contexts.
    context_start = "(start - start % n_words - n_words)"
    context_columns = aliased_columns(
        n_missing=f"greatest(-{context_start}, 0)",
        stretch=f"slice(words, greatest({context_start}, 0) + 1, 3 * n_words + least({context_start}, 0))",
    )
    n_batches = max(1, math.ceil(index_df.count() / search.max_index_rows))
    batch_expr = f"pmod(hash(item, item_fingerprint), {n_batches})"
    candidate_batches = (
        probes.join(broadcast(index_df.filter(f"{batch_expr} = {batch}")), "slot")
        .filter(f"bit_count(fingerprint ^ item_fingerprint) <= {search.radius}")
        .select("key", "item", *context_columns)
        .distinct()
        .withColumn("find", xxhash64("item", "n_missing", "stretch"))
        for batch in range(n_batches)
    )
    return reduce(DataFrame.union, map(scratch.table, candidate_batches))


def _extract_passages(
    candidates: DataFrame, items: DataFrame, shingles: DataFrame
) -> DataFrame:
    """Return the shingles (`seen`) of each candidate passage with enough `shared` shingles."""
    min_overlaps = shingles.groupBy("item").agg(
        count_if("is_counted").alias("n_needed")
    )
    seen = "slice(nearby, greatest(start, 0) + 1, greatest(size(expected) + least(start, 0), 0))"
    aligned = (
        "transform(seen, (shingle, at) -> shingle = expected[at - least(start, 0)])"
    )
    return (
        repartition_for_compute(candidates, "find")
        .join(items.join(min_overlaps, "item"), "item")
        # Wrap the shingles in a generator so Spark computes them once, not once per filter.
        .selectExpr("*", f"explode(array({_shingles('stretch')})) AS nearby")
        .filter("size(array_intersect(nearby, expected)) >= n_needed")
        .selectExpr(
            "*", "explode(sequence(-n_missing, 2 * n_words - n_missing - 1)) AS start"
        )
        .selectExpr("*", f"{seen} AS seen")
        .selectExpr("*", "array_intersect(seen, expected) AS shared")
        .filter("size(shared) >= n_needed")
        .filter(
            f"size(seen) IN (size(expected), size(nearby)) OR array_contains({aligned}, true)"
        )
        .select("find", "item_id", "start", "seen", "expected", "shared")
    )


def _verify_passages(
    passages: DataFrame, shingles: DataFrame, n_items: int, search: SimHashSearch
) -> DataFrame:
    """Return `find`, `item_id` and `similarity` for passages that meet the similarity threshold."""
    exploded_df = passages.selectExpr(
        "find",
        "item_id",
        "start",
        "size(shared) AS n_shared",
        "posexplode(array_union(shared, concat(seen, expected))) AS (place, shingle)",
    )
    weight = _shingle_weight(n_items)
    similarity = expr(f"sum(if(place < n_shared, {weight}, 0)) / sum({weight})")
    return (
        exploded_df.join(
            shingles.select("shingle", "n_holders").distinct(), "shingle", "left"
        )
        .groupBy("find", "item_id", "start")
        .agg(similarity.alias("similarity"))
        .filter(col("similarity") >= search.min_similarity)
        .drop("start")
    )
