"""Row checks: which readings can train or be scored, and why the others cannot."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stemline.config import LABEL
from stemline.functions.text import has_content, usable_measurement


def _values(cols) -> Column:
    return F.array(*[F.col(c) if isinstance(c, str) else c for c in cols])


def all_usable(cols) -> Column:
    """True when every given measurement is present, finite and not negative.

    The measurements are gathered into one array and tested inside a lambda,
    so each is referenced once. When Spark pushes this test below the
    projection that computes the measurements, it then copies each
    measurement's expression once, not once per comparison.
    """
    return F.forall(_values(cols), usable_measurement)


def measurement_problem(cols) -> Column:
    """'missing_measurement' if any is null, 'bad_measurement' if any is NaN, infinite or negative."""
    kinds = F.transform(
        _values(cols),
        lambda x: F.when(x.isNull(), F.lit(2)).when(~usable_measurement(x), F.lit(1)).otherwise(F.lit(0)),
    )
    worst = F.array_max(kinds)
    return F.when(worst == 2, F.lit("missing_measurement")).when(worst == 1, F.lit("bad_measurement"))


def observation_status(features, corrupt: str = "_corrupt_record", label: str = LABEL) -> Column:
    """Status of a landed reading whose measurements are already doubles.

    The first that applies: corrupt, unusable_measurement, missing_label, ok.
    """
    return (
        F.when(F.col(corrupt).isNotNull(), F.lit("corrupt"))
        .when(~all_usable(features), F.lit("unusable_measurement"))
        .when(F.col(label).isNull(), F.lit("missing_label"))
        .otherwise(F.lit("ok"))
    )


def message_reason(features, value: str = "value", corrupt: str = "_corrupt_record", label: str = LABEL) -> Column:
    """First reason a parsed message cannot give a usable labelled reading, or null."""
    return (
        F.when(F.col(value).isNull(), F.lit("null_value"))
        .when(~has_content(value), F.lit("blank_value"))
        .when(F.col(corrupt).isNotNull(), F.lit("not_one_object"))
        .otherwise(
            F.coalesce(
                measurement_problem(features),
                F.when(F.col(label).isNull(), F.lit("missing_label")),
            )
        )
    )


def keyed_reason(features, label: str = LABEL) -> Column:
    """First reason a keyed row cannot be scored or evaluated, or null."""
    return F.coalesce(measurement_problem(features), F.when(F.col(label).isNull(), F.lit("missing_label")))
