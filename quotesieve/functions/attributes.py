"""Column expressions over ``attrs``, the array of arbitrary label/value pairs from a company page."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_attribute(attrs: Column | str, label: Column | str) -> Column:
    """Return the value of the last attribute with exactly this label, or null if there is none."""
    return F.try_element_at(
        F.filter(attrs, lambda attr: attr["label"] == label), F.lit(-1)
    )["value"]


def get_attributes(attrs: str, labels: Column) -> Column:
    """Return the ``get_attribute`` value for each of ``labels`` using a single hash join.

    ``labels`` must be distinct and include every label in ``attrs``.
    """
    row_labels = F.coalesce(
        F.array_distinct(F.array_compact(F.col(attrs)["label"])), F.array()
    )
    value_map = F.map_from_arrays(
        row_labels, F.transform(row_labels, lambda label: get_attribute(attrs, label))
    )
    return F.map_values(
        F.map_zip_with(
            F.map_from_arrays(labels, labels), value_map, lambda label, _, value: value
        )
    )


def labels_except(attrs: Column, excluded: Collection[str]) -> Column:
    """Return the sorted, distinct labels not in ``excluded``, as an empty array rather than null if there are none."""
    other_labels = F.array_except(
        F.array_compact(attrs["label"]), F.lit(list(excluded))
    )
    return F.coalesce(F.sort_array(other_labels), F.array())


def normalize_attributes_except(attrs: Column | str, label: str) -> Column:
    """Drop attributes with the given label, lowercase the remaining labels, and sort by label and value."""
    other_attrs = F.filter(attrs, lambda attr: attr["label"] != label)
    return F.sort_array(
        F.transform(
            other_attrs, lambda attr: attr.withField("label", F.lower(attr["label"]))
        )
    )
