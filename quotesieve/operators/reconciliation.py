"""Reconciliation of saved and replayed alerts, showing what a rerun would add, withdraw or relabel.

Both sides are multisets: duplicate rows and labels are counted, strings must match exactly, and comparisons are
null-safe. Each side is aggregated to counts before joining, so heavily duplicated rows can't cause join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotesieve.schemas import LISTING_KEYS

_ALERT_KEYS = ("run_date", *LISTING_KEYS)


def compare_counts_by_key(
    saved: DataFrame, replayed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the row counts ``n_saved`` and ``n_replayed`` for each distinct key on either side, including nulls."""
    # A struct key makes the join null-safe, and joining by name coalesces the two sides' keys into one column.
    join_key = F.struct(*keys).alias("key")
    sides = {"n_saved": saved, "n_replayed": replayed}
    left, right = (
        df.groupBy(join_key).agg(F.count("*").alias(name)) for name, df in sides.items()
    )
    return left.join(right, "key", "full").select(
        "key.*", *(F.coalesce(name, F.lit(0)).alias(name) for name in sides)
    )


def _split_labels() -> Column:
    return F.coalesce(F.array_remove(F.split("filter", ", "), ""), F.array())


def reconcile_alerts(saved: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return a ``status``, both row counts and three sorted label arrays per run date and listing on either side.

    ``shared`` is the multiset intersection of the labels; ``only_saved`` and ``only_replayed`` are the differences.
    The status is ``saved_only``, ``replayed_only``, ``same`` or ``differs``.
    """
    # Append a null sentinel label to every row so that rows and labels are counted in the same pass.
    label = F.explode(
        F.array_append(_split_labels(), F.lit(None).cast("string"))
    ).alias("label")
    counts = compare_counts_by_key(
        saved.select(*_ALERT_KEYS, label),
        replayed.select(*_ALERT_KEYS, label),
        [*_ALERT_KEYS, "label"],
    )
    is_sentinel = F.col("label").isNull()
    n_saved = F.col("n_saved")
    n_replayed = F.col("n_replayed")

    def collect_labels(count: Column) -> Column:
        repeated = F.when(
            ~is_sentinel & (count > 0), F.array_repeat("label", count.cast("int"))
        )
        return F.flatten(F.sort_array(F.collect_list(repeated)))

    label_counts = {
        "shared": F.least(n_saved, n_replayed),
        "only_saved": n_saved - n_replayed,
        "only_replayed": n_replayed - n_saved,
    }
    alerts = counts.groupBy(*_ALERT_KEYS).agg(
        *(
            F.max(F.when(is_sentinel, F.col(name))).alias(name)
            for name in ("n_saved", "n_replayed")
        ),
        *(collect_labels(count).alias(name) for name, count in label_counts.items()),
    )
    status = (
        F.when(n_replayed == 0, "saved_only")
        .when(n_saved == 0, "replayed_only")
        .when(
            (n_saved == n_replayed)
            & (F.size("only_saved") + F.size("only_replayed") == 0),
            "same",
        )
        .otherwise("differs")
    )
    return alerts.select(
        *_ALERT_KEYS, status.alias("status"), "n_saved", "n_replayed", *label_counts
    )


def diff_labels(saved: DataFrame, replayed: DataFrame) -> DataFrame:
    """Return one row per label on either side, with the ``change`` a rerun makes: kept, withdrawn or added.

    The saved labels are the kept plus withdrawn rows; the replayed labels are the kept plus added rows.
    """
    saved_labels, replayed_labels = (
        df.select(*_ALERT_KEYS, F.explode(_split_labels()).alias("label"))
        for df in (saved, replayed)
    )
    changes = {
        "kept": saved_labels.intersectAll(replayed_labels),
        "withdrawn": saved_labels.exceptAll(replayed_labels),
        "added": replayed_labels.exceptAll(saved_labels),
    }
    kept, withdrawn, added = (
        df.withColumn("change", F.lit(change_type))
        for change_type, df in changes.items()
    )
    return kept.union(withdrawn).union(added)
