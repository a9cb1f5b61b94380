"""Detect benchmark passages in a training corpus using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of `w` consecutive k-grams, the one with the minimum hash is selected as a fingerprint. Two texts that
share a span of `w + k - 1` words are guaranteed to share a fingerprint, although only about `2 / (w + 1)` of the
positions enter the join. Each candidate match is extended to the full passage and compared word by word, so the result
is exact. Everything uses native column expressions, with no Python UDFs.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.llm.arrays import (
    reduce_windows,
    hash_windows,
    let,
    lower_ascii,
    map_windows,
    split_words,
)
from firmline.llm.frames import (
    fits_broadcast,
    flag_possible_matches,
    join_lookup,
    exclude_documents,
)
from firmline.sources.scratch import materialise

PASSAGE_WORDS = 13
MIN_HIT_PERCENT = 5

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
# A packed hash (the `mark` column) is a k-gram hash with its position in the low bits, so taking the minimum breaks
# ties by leftmost position.
_POSITION_BITS = 30
_POSITION_MASK = 2**_POSITION_BITS - 1


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return `n_words`, `n_hit` (words in matched passages), `spans`, `item_ids` and `contaminated` per `doc_id`.

    A passage is any `passage_words` consecutive words of a benchmark item (`item_id`, `text`), or the entire item if it
    is shorter. ASCII case and punctuation are ignored. Spans are zero-based word offsets with an exclusive `end`. A
    document is contaminated if it has matches and they cover at least `min_hit_percent` of its words.

    On either side, null texts and texts without words match nothing. Duplicate documents or items count once, and
    other columns are ignored. If the benchmark is empty, all documents are clean.
    """
    passages = materialise(_extract_passages(benchmark, passage_words), "passages")
    candidates = materialise(
        _find_candidate_matches(documents, passages, passage_words), "hits"
    )
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + 16 * (
        F.size("passage") + F.size("item_ids")
    )
    hits = join_lookup(
        candidates.filter("passage IS NOT NULL"),
        passages,
        "passage",
        "inner",
        row_bytes,
    )
    hits = hits.select(
        "doc_id",
        "n_words",
        F.struct("start", F.size("passage").alias("size")).alias("hit"),
        "item_ids",
    )
    all_documents = candidates.filter("is_first").select("doc_id", "n_words")

    def expand_to_positions(hit: Column) -> Column:
        return F.sequence(hit.start, hit.start + hit.size - 1)

    hits_by_doc = hits.unionByName(all_documents, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    hits_by_doc = hits_by_doc.agg(
        F.max("n_words").alias("n_words"),
        _sorted_union(F.transform(F.collect_set("hit"), expand_to_positions)).alias(
            "positions"
        ),
        _sorted_union(F.collect_set("item_ids")).alias("item_ids"),
    )
    n_hit = F.size("positions").cast("long")
    return hits_by_doc.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        let(F.col("positions"), _positions_to_spans).alias("spans"),
        "item_ids",
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop documents flagged by `find_contamination`. Other rows, including duplicates, are returned unchanged."""
    contamination = find_contamination(
        documents, benchmark, passage_words, min_hit_percent
    )
    return exclude_documents(documents, contamination.filter("contaminated"))


def winnow(words: Column, guarantee_threshold: int) -> Column:
    """Select packed hashes such that texts sharing `guarantee_threshold` consecutive words share a fingerprint."""
    kgram_size = guarantee_threshold // 2 + 1

    def pack_hash(kgram_hash: Column, position: Column) -> Column:
        return kgram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(position.cast("long"))

    packed_hashes = F.transform(hash_windows(words, kgram_size), pack_hash)
    return F.array_distinct(
        reduce_windows(packed_hashes, guarantee_threshold - kgram_size + 1, F.least)
    )


def _tokenize(text: str) -> Column:
    return split_words(lower_ascii(F.col(text)), _SEPARATORS)


def _extract_passages(benchmark: DataFrame, passage_words: int) -> DataFrame:
    """Return each distinct `passage` with the `item_ids` that contain it."""

    def build_passages(words: Column) -> Column:
        return map_windows(
            words,
            F.least(F.size(words), F.lit(passage_words)),
            lambda passage, _: passage,
        )

    passages = benchmark.select(
        "item_id", F.explode(let(_tokenize("text"), build_passages)).alias("passage")
    )
    return passages.groupBy("passage").agg(F.collect_set("item_id").alias("item_ids"))


def _choose_guarantee_thresholds(lengths: Iterable[int]) -> list[int]:
    """Choose a small set of winnowing thresholds so that each passage length is in [t, 2t] for some threshold t."""
    thresholds = []
    for length in sorted(lengths):
        if not thresholds or length > 2 * thresholds[-1]:
            thresholds.append(length)
    return thresholds


def _find_candidate_matches(
    documents: DataFrame, passages: DataFrame, passage_words: int
) -> DataFrame:
    """Return the candidate `passage` and its `start` for each fingerprint a document shares with the benchmark.

    Rows for a document's first fingerprint are always kept, flagged `is_first`, to avoid scanning the text twice.
    """
    lengths = [
        size for (size,) in passages.select(F.size("passage")).distinct().collect()
    ]
    thresholds = _choose_guarantee_thresholds(lengths or [passage_words])
    fingerprint = F.shiftright("mark", _POSITION_BITS).alias("fingerprint")
    position = F.col("mark").bitwiseAND(_POSITION_MASK).cast("int")

    # A fingerprint has few distinct (lead, size) pairs however many passages share it, which bounds the join fan-out.
    first_hash = F.coalesce(
        *(
            F.get(winnow(F.col("passage"), threshold), 0)
            for threshold in reversed(thresholds)
        )
    )
    anchors = passages.select(first_hash.alias("mark"), F.size("passage").alias("size"))
    anchors = materialise(
        anchors.select(fingerprint, position.alias("lead"), "size").distinct(),
        "anchors",
    )

    def with_packed_hashes(words: Column) -> Column:
        packed_hashes = F.concat(
            *(winnow(words, threshold) for threshold in thresholds)
        )
        return F.struct(words.alias("words"), packed_hashes.alias("marks"))

    df = documents.select(
        "doc_id", let(_tokenize("text"), with_packed_hashes).alias("text")
    ).select("doc_id", "text.*")
    df = df.select(
        "doc_id", "words", F.posexplode_outer("marks").alias("number", "mark")
    )
    # Attach the surrounding words to each fingerprint so that the join never has to shuffle the full text.
    max_lead = thresholds[-1] // 2
    words_before = F.least(position, F.lit(max_lead))
    fingerprints = df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        (F.zeroifnull("number") == 0).alias("is_first"),
        fingerprint,
        position.alias("position"),
        words_before.alias("before"),
        F.slice("words", position - words_before + 1, max_lead + passage_words).alias(
            "around"
        ),
    )
    start_in_bounds = F.col("lead") <= F.col("before")
    candidates = _join_anchors(fingerprints, anchors).filter(
        start_in_bounds | F.col("is_first")
    )
    passage = F.when(
        start_in_bounds,
        F.slice("around", F.col("before") - F.col("lead") + 1, F.col("size")),
    )
    start = F.col("position") - F.col("lead")
    return candidates.select(
        "doc_id", "n_words", "is_first", start.alias("start"), passage.alias("passage")
    )


def _join_anchors(fingerprints: DataFrame, anchors: DataFrame) -> DataFrame:
    """Left join document fingerprints to benchmark fingerprints. Unmatched rows may be dropped unless `is_first`.

    With their context words, the document fingerprints are many times larger than the corpus. If the benchmark side is
    too large to broadcast, only rows that pass a size-bounded Bloom filter are shuffled, and hot keys are salted.
    """
    if fits_broadcast(anchors):
        return fingerprints.join(F.broadcast(anchors), "fingerprint", "left")
    candidates = flag_possible_matches(
        fingerprints, anchors, "fingerprint", "may_match"
    ).filter("may_match OR is_first")
    return join_lookup(
        materialise(candidates.drop("may_match"), "fingerprints"),
        anchors,
        "fingerprint",
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted positions into contiguous [start, end) spans."""
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
