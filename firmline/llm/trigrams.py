"""A trigram inverted index and Boolean queries for prefiltering regular expression searches.

Text matching `secret|token` must contain either "sec", "ecr", "cre" and "ret", or "tok", "oke" and "ken". Intersecting
those posting lists yields a small set of candidate documents (Cox, 2012). Index and queries are case-insensitive.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.llm.arrays import single_bit

# Queries are in disjunctive normal form: a text matches if it contains every trigram of at least one alternative.
Query = frozenset[frozenset[str]]
MATCH_ALL: Query = frozenset({frozenset()})

# Queries with more alternatives than this are relaxed, which adds false positives but no false negatives.
_MAX_ALTERNATIVES = 64
# Patterns run in Java, which parses this syntax differently from Python: nested classes, \v, octals and flags u and x.
_JAVA_DIALECT = re.compile(r"\[\^?\]?(?:\\.|[^\]\\])*\[|&&|\\[v0]|\(\?[a-z-]*[ux]")
_CHUNK_BYTES = 4096


class _PatternInfo(NamedTuple):
    """Analysis of a subpattern: all `strings` it can match, if few enough, and a `query` every match satisfies."""

    strings: frozenset[str] | None = None
    query: Query = MATCH_ALL


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or `MATCH_ALL` if no required trigram can be derived."""
    if _JAVA_DIALECT.search(pattern):
        return MATCH_ALL
    try:
        return _analyse_sequence(regex_parser.parse(pattern)).query
    except re.error:
        return MATCH_ALL


def build_trigram_index(documents: DataFrame) -> DataFrame:
    """Build postings per byte `trigram` and `block` of 64 consecutive ids, with a `members` bitmap of documents.

    Persist the index to try new rules without rescanning the corpus. If queried directly, the search filter is pushed
    below the aggregate, so only the requested postings are built. Null texts and those under three bytes have none.
    """

    def explode_offsets(size: int, step: int) -> Column:
        return F.explode(
            F.sequence(
                F.lit(1),
                F.greatest(F.length("bytes") - size + 1, F.lit(1)),
                F.lit(step),
            )
        )

    bitmap_cols = [
        block_of(F.col("doc_id")).alias("block"),
        bit_of(F.col("doc_id")).alias("bit"),
    ]
    df = documents.select(*bitmap_cols, F.lower("text").cast("binary").alias("bytes"))
    df = df.withColumn("at", explode_offsets(3, _CHUNK_BYTES))
    df = df.withColumn(
        "bytes", F.substring("bytes", F.col("at"), _CHUNK_BYTES + 2)
    ).withColumn("at", explode_offsets(3, 1))
    postings = df.groupBy(
        F.substring("bytes", F.col("at"), 3).alias("trigram"), "block"
    )
    return postings.agg(F.bit_or("bit").alias("members")).filter(
        F.length("trigram") == 3
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return one `candidates` bitmap per query for each `block` with a candidate. No query may be `MATCH_ALL`."""
    query_trigrams = sorted(
        {
            trigram
            for query in queries
            for alternative in query
            for trigram in alternative
        }
    )
    trigram = F.col("trigram").cast("string")
    postings = F.map_from_entries(F.collect_list(F.struct(trigram, "members")))
    blocks = (
        index.filter(trigram.isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
    )

    def intersect_postings(trigrams: frozenset[str]) -> Column:
        bitmaps = (
            F.try_element_at("postings", F.lit(trigram)) for trigram in sorted(trigrams)
        )
        return F.coalesce(reduce(Column.bitwiseAND, bitmaps), F.lit(0))

    candidates = [
        reduce(Column.bitwiseOR, map(intersect_postings, sorted(query, key=sorted)))
        for query in queries
    ]
    candidates_df = blocks.select(
        "block", F.array(*candidates).cast("array<long>").alias("candidates")
    )
    return candidates_df.filter(F.exists("candidates", lambda bitmap: bitmap != 0))


def block_of(doc_id: Column) -> Column:
    """Return a document's postings block. A null id is treated as id 0, which can only add false positives."""
    return F.shiftright(F.zeroifnull(doc_id).cast("long"), 6)


def bit_of(doc_id: Column) -> Column:
    """Return a document's bitmask within its block."""
    return single_bit(F.zeroifnull(doc_id).bitwiseAND(63))


def _analyse_sequence(nodes: Iterable[tuple]) -> _PatternInfo:
    """Concatenate the string sets of adjacent nodes while their product stays small, and AND the resulting queries."""
    query = MATCH_ALL
    literals = frozenset({""})
    is_exact = True
    for info in (_analyse_node(opcode.name, value) for opcode, value in nodes):
        if (
            info.strings is not None
            and len(literals) * len(info.strings) <= _MAX_ALTERNATIVES
        ):
            literals = frozenset(map("".join, product(literals, info.strings)))
        else:
            query = _and_queries(
                _and_queries(query, _analyse_strings(literals).query), info.query
            )
            literals = info.strings or frozenset({""})
            is_exact = False
    return (
        _analyse_strings(literals)
        if is_exact
        else _PatternInfo(query=_and_queries(query, _analyse_strings(literals).query))
    )


def _analyse_node(opcode: str, value) -> _PatternInfo:
    match opcode, value:
        case "LITERAL", code if code < 128:
            return _analyse_strings({chr(code).lower()})
        case "RANGE", (low, high) if high < 128:
            return _analyse_strings(chr(code).lower() for code in range(low, high + 1))
        case "IN", members:
            return _analyse_alternation(
                [_analyse_sequence([member]) for member in members]
            )
        case "BRANCH", (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches]
            )
        case ("SUBPATTERN", (*_, body)) | ("ATOMIC_GROUP", body):
            return _analyse_sequence(body)
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return _analyse_strings({""})
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (0, 1, body):
            return _analyse_alternation(
                [_analyse_sequence(body), _analyse_strings({""})]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            _,
            body,
        ) if (
            min_repeats > 0
        ):
            return _PatternInfo(
                query=_analyse_sequence(list(body) * min(min_repeats, 3)).query
            )
    return _PatternInfo()


def _analyse_alternation(branches: Sequence[_PatternInfo]) -> _PatternInfo:
    if all(branch.strings is not None for branch in branches):
        return _analyse_strings(
            string for branch in branches for string in branch.strings
        )
    return _PatternInfo(
        query=_simplify_alternatives(
            alternative for branch in branches for alternative in branch.query
        )
    )


def _analyse_strings(strings: Iterable[str]) -> _PatternInfo:
    strings = frozenset(strings)
    alternatives = (
        frozenset(string[i : i + 3] for i in range(len(string) - 2))
        for string in strings
    )
    return _PatternInfo(strings, _simplify_alternatives(alternatives))


def _and_queries(left: Query, right: Query) -> Query:
    if len(left) * len(right) > _MAX_ALTERNATIVES:
        return max(left, right, key=lambda query: min(map(len, query)))
    return _simplify_alternatives(
        left_alt | right_alt for left_alt, right_alt in product(left, right)
    )


def _simplify_alternatives(alternatives: Iterable[frozenset[str]]) -> Query:
    """Drop redundant alternatives that are strict supersets of another."""
    alternatives = set(alternatives)
    return frozenset(
        alt for alt in alternatives if not any(other < alt for other in alternatives)
    )
