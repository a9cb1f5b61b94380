"""URL filtering: allow or block pages by rule, falling back to a trained classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of host and path, so it generalises from a small
labelled dataset to similar hosts and paths. Inference requires no shuffle and no Python UDFs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmline.llm.arrays import let, lower_ascii, map_windows
from firmline.sources.scratch import materialise

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 20_000
FEATURES = 2**16
GRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A `verdict` for URLs on the lowercase `host`, or any of its subdomains, whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if null or missing `://`."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if the URL is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of `url`, plus the longest matching `rule` and its `verdict` (null if none matches).

    Ties are broken by the longer host, then in favour of blocking.
    """
    host, path = F.col("host"), F.col("path")
    best = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.name), -len(rule.host), rule.verdict != BLOCK),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        best = best.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
    parsed = pages.withColumns(
        {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}
    )
    return parsed.withColumns({"rule": best.rule, "verdict": best.verdict})


def fit_url_model(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, reg_param: float = 1e-3
) -> LogisticRegressionModel | None:
    """Train a classifier on rows with a `url` and a `verdict`. Return None unless both classes are present.

    Up to `max_examples` distinct rows are sampled by hash. Rows with a null or unrecognised verdict are ignored.
    """
    examples = (
        labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    examples = materialise(
        examples.orderBy(F.xxhash64("url"), "url", "verdict").limit(max_examples),
        "urls",
    )
    if examples.select("verdict").distinct().count() < 2:
        return None
    label = (F.col("verdict") == BLOCK).cast("double")
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=50, tol=1e-5
    )
    return estimator.fit(
        _with_features(examples.withColumn("label", label), F.col("url"))
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: LogisticRegressionModel | None,
    max_risk: float = 0.5,
) -> DataFrame:
    """Run `apply_url_rules`, add the model's `risk` score, and block unmatched rows that score above `max_risk`.

    Without a model the risk is 0. A null or malformed URL is treated as an empty host and path. Duplicate rows are
    preserved, and existing columns with the same names as the five added ones are overwritten.
    """
    df = apply_url_rules(pages, rules).select(F.struct("*").alias("row"))
    risk = F.lit(0.0)
    if model is not None:
        df = model.transform(_with_features(df, F.col("row.url")))
        risk = vector_to_array(F.col("probability"))[1]
    scored = df.select(F.col("row").withField("risk", risk).alias("row")).select(
        "row.*"
    )
    return scored.withColumn(
        "verdict",
        F.coalesce("verdict", F.when(F.col("risk") > max_risk, BLOCK).otherwise(ALLOW)),
    )


def _with_features(df: DataFrame, url: Column) -> DataFrame:
    """Add a `features` vector of hashed n-grams, tagged by URL component and including start and end markers."""

    def extract_ngrams(tag: str, component: Column) -> Column:
        def ngrams_of_size(characters: Column, size: int) -> Column:
            return map_windows(
                characters, size, lambda ngram, _: F.concat_ws("", F.lit(tag), ngram)
            )

        characters = F.split(F.concat(F.lit("^"), component, F.lit("$")), "")
        return let(
            characters,
            lambda chars: F.concat(
                *(ngrams_of_size(chars, size) for size in GRAM_SIZES)
            ),
        )

    ngrams_df = df.withColumn(
        "grams",
        F.concat(
            extract_ngrams("host ", host_of(url)), extract_ngrams("path ", path_of(url))
        ),
    )
    return HashingTF(
        numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"
    ).transform(ngrams_df)
