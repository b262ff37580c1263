"""Preparing flight records for the delay models.

The preparation keeps the columns known at take-off, types them, keeps the
labelled rows, drops sparse columns, fills gaps and replaces the airports by
busy / middling / quiet tiers.  It is split into a *fit* step, which learns
statistics from labelled rows, and a *transform* step that applies them, so
the same fitted state can prepare new rows later.

Fitting takes two aggregate scans (column statistics; airport frequencies)
whatever the number of columns or files; transforming is one scan with
broadcast joins to the small fitted tables.  With ``by=("src_file",)`` every
statistic is fitted per delivery file instead, still in the same scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tarmac.operators.cleaning import cast_by_role, labelled_rows
from tarmac.operators.features import apply_dictionary, frequency_dictionary
from tarmac.operators.imputation import (column_stats, fill_means, fill_values_from_row,
                                         per_group_fills, rollup_stats, sparse_columns)
from tarmac.plans.layout import (KEPT_CATEGORICAL, KEPT_NUMERIC, LABEL, ROW_KEY,
                                 SPARSE_DENOMINATOR, SPARSE_NUMERATOR, TIER_SPLITS)
from tarmac.sources.storage import freeze

MISSING_AIRPORT = "0"


def typed_flights(raw: DataFrame, keep: Sequence[str] = ROW_KEY) -> DataFrame:
    """Kept flight columns typed by the number rule; ``NA`` airports become null."""
    return cast_by_role(raw, KEPT_NUMERIC, KEPT_CATEGORICAL, keep=keep)


def labelled_flights(raw: DataFrame, keep: Sequence[str] = ROW_KEY) -> DataFrame:
    """Typed flights whose arrival delay (the label) is known."""
    return labelled_rows(typed_flights(raw, keep), LABEL)


@dataclass
class FittedPreparation:
    """What the preparation learnt: dropped columns, fill values and airport dictionary."""

    numeric: list[str]
    categorical: list[str]
    dropped_sparse: list[str]
    fills: dict | DataFrame
    dictionary: DataFrame
    by: tuple = ()
    splits: list = field(default_factory=lambda: list(TIER_SPLITS))

    @property
    def output_columns(self) -> list[str]:
        return ([c for c in self.numeric if c not in self.dropped_sparse]
                + [f"{c}_cat" for c in self.categorical if c not in self.dropped_sparse])

    def transform(self, typed: DataFrame, keep: Sequence[str] = ROW_KEY) -> DataFrame:
        """Prepare typed rows (labelled or not) with the fitted state."""
        num = [c for c in self.numeric if c not in self.dropped_sparse]
        cats = [c for c in self.categorical if c not in self.dropped_sparse]
        df = typed.select(*keep, *[c for c in self.by if c not in keep], *num, *cats)
        df = fill_means(df, [c for c in num if c != LABEL], self.fills, self.by)
        for c in cats:
            df = apply_dictionary(df, self.dictionary, c, f"{c}_cat", by=self.by,
                                  splits=self.splits, fill=MISSING_AIRPORT)
        return df.select(*keep, *num, *[f"{c}_cat" for c in cats])


def fit_preparation(labelled: DataFrame, by: Sequence[str] = (),
                    numeric: Sequence[str] = KEPT_NUMERIC,
                    categorical: Sequence[str] = KEPT_CATEGORICAL) -> FittedPreparation:
    """Fit sparsity, mean fill values and airport ranks on labelled, typed rows.

    The label is never imputed.  Sparsity is always decided over all rows,
    so every group yields the same columns."""
    by = tuple(by)
    numeric, categorical = list(numeric), list(categorical)
    features = [c for c in numeric if c != LABEL]
    stats = column_stats(labelled, features, by=by, count_only=categorical + [LABEL])
    if by:
        stats = freeze(stats)
        global_row = rollup_stats(stats, features, count_only=categorical + [LABEL]).collect()[0]
    else:
        global_row = stats.collect()[0]
    dropped = sparse_columns(global_row, features + categorical, SPARSE_NUMERATOR, SPARSE_DENOMINATOR)
    kept_features = [c for c in features if c not in dropped]
    if by:
        # A group without any value in a feature takes the mean over all rows.
        overall = fill_values_from_row(global_row, kept_features)
        own = per_group_fills(stats, kept_features, by)
        fills = freeze(own.fillna({f"{c}__fill": v for c, v in overall.items() if v is not None}))
    else:
        fills = fill_values_from_row(global_row, kept_features)
    kept_cats = [c for c in categorical if c not in dropped]
    dictionary = freeze(frequency_dictionary(labelled, kept_cats, by=by, fill=MISSING_AIRPORT))
    return FittedPreparation(numeric, categorical, dropped, fills, dictionary, by)


def preparation_from_stats(stats: Mapping, dictionary: DataFrame, numeric: Sequence[str] = KEPT_NUMERIC,
                           categorical: Sequence[str] = KEPT_CATEGORICAL) -> FittedPreparation:
    """The preparation that column statistics and airport ranks of the labelled rows make, wherever they were summed."""
    features = [c for c in numeric if c != LABEL]
    dropped = sparse_columns(stats, features + list(categorical), SPARSE_NUMERATOR, SPARSE_DENOMINATOR)
    fills = fill_values_from_row(stats, [c for c in features if c not in dropped])
    return FittedPreparation(list(numeric), list(categorical), dropped, fills, dictionary)


def prepared_columns(labelled: DataFrame, numeric: Sequence[str] = KEPT_NUMERIC,
                     categorical: Sequence[str] = KEPT_CATEGORICAL) -> list[str]:
    """The prepared table's value columns in order (sparse ones left out), from
    one aggregate over the labelled rows."""
    features = [c for c in numeric if c != LABEL]
    row = column_stats(labelled, features, count_only=list(categorical) + [LABEL]).collect()[0]
    dropped = sparse_columns(row, features + list(categorical), SPARSE_NUMERATOR, SPARSE_DENOMINATOR)
    return ([c for c in numeric if c not in dropped]
            + [f"{c}_cat" for c in categorical if c not in dropped])


def prepare(raw: DataFrame, by: Sequence[str] = (),
            key: Sequence[str] = ROW_KEY) -> tuple[DataFrame, FittedPreparation]:
    """Raw flight rows -> (prepared labelled rows, fitted state).  The columns ``key`` name a row."""
    labelled = labelled_flights(raw, key)
    fitted = fit_preparation(labelled, by=by)
    return fitted.transform(labelled, key), fitted
