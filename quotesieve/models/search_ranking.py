"""Rank search results to find each company's own page, using the directory for training labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.addresses import is_index_page, parse_search_term
from quotesieve.markets import INDEX_URL
from quotesieve.models.logistic import PersistedClassifier
from quotesieve.session import checkpoint

FEATURES = (
    "log_rank",
    "is_index",
    "is_below_index",
    "has_query",
    "depth",
    "symbol_overlap",
)


def search_candidates(
    search_results: DataFrame, index_url: str = INDEX_URL
) -> DataFrame:
    """Return one row per company search term and URL, with features derived only from the term, rank and URL."""
    url = F.col("url")
    symbol_letters = F.lower(F.regexp_extract("symbol", "[A-Za-z]+", 0))
    prefix_lengths = F.sequence(F.lit(0), F.length(symbol_letters))
    prefixes = F.transform(
        prefix_lengths,
        lambda length: F.concat(F.lit("/"), F.left(symbol_letters, length)),
    )
    # Count the symbol prefixes, including the empty one, that appear at the start of a URL segment.
    overlap = F.size(F.filter(prefixes, lambda prefix: F.lower(url).contains(prefix)))
    return (
        search_results.filter(url.isNotNull())
        .select("*", *parse_search_term(index_url))
        .filter(F.col("isin") != "")
        .groupBy("term", "isin", "symbol", "url")
        .agg(F.min("rank").alias("rank"))
        .withColumns(
            {
                "log_rank": F.log(F.greatest("rank", F.lit(1))),
                "is_index": is_index_page(index_url).cast("double"),
                "is_below_index": url.startswith(index_url).cast("double"),
                "has_query": url.contains("?").cast("double"),
                "depth": F.regexp_count(url, F.lit("/")),
                "symbol_overlap": overlap / (F.length(symbol_letters) + 1),
            }
        )
    )


def select_best_results(
    search_results: DataFrame,
    directory: DataFrame,
    train_filter: Column,
    model_path: str,
    index_url: str = INDEX_URL,
) -> DataFrame:
    """Train on the terms matching ``train_filter``, save the model, and select the best ``url`` for each other term.

    ``train_filter`` may reference a term's ``isin`` and ``symbol``. Terms with no result confirmed by the directory
    are excluded from training, because the company may simply be missing from the directory.
    """
    candidates = checkpoint(search_candidates(search_results, index_url))
    positives = directory.select("isin", "url", F.lit(True).alias("right")).distinct()
    labelled = (
        candidates.filter(train_filter)
        .join(positives, ["isin", "url"], "left")
        .fillna({"right": False})
    )
    examples = checkpoint(
        labelled.join(
            labelled.filter("right").select("term").distinct(), "term", "left_semi"
        )
    )
    scored = PersistedClassifier(model_path, FEATURES).fit_and_score(
        examples, "right", candidates.filter(~train_filter)
    )
    return scored.groupBy("term").agg(
        F.min(F.struct(-F.col("score"), "rank", "url"))["url"].alias("url")
    )
