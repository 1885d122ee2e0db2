"""Window computations over ordered series of any length.

A plain ``Window.partitionBy(key)`` sends a whole series to one task, which does not scale when
the table is skewed towards one symbol or log file. :class:`Series` counts the rows per series
first and splits the long ones into chunks that tasks process independently:

* Boundaries are sampled from the series itself, so chunks stay balanced even if rows cluster in
  time.
* Bounded windows see their neighbouring rows because chunks overlap by the window's extent.
* Unbounded computations (row numbering, totals, gap filling) aggregate each chunk to one summary
  row and propagate those summaries across chunks.

Chained steps share one shuffle. Short series are never split, and only the rows of chunked series
are scanned again to compute summaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.rolling import next_non_null, previous_non_null
from tickloom.operators.keyed import broadcast_if_small
from tickloom.operators.pieces import (
    OVERLAP_COLUMN,
    CHUNK_COLUMN,
    SeriesChunker,
    SeriesLengths,
)

_GLOBAL_KEY_COLUMN = "_whole_table"


@dataclass(frozen=True)
class Series:
    """Rows grouped into series by ``keys`` and sorted ascending by ``order``; see :meth:`of`."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        before: int = 0,
        after: int = 0,
        measure: DataFrame | None = None,
        lengths: SeriesLengths | None = None,
    ) -> Self:
        """Count the rows per series (one Spark job) and split oversized series into chunks.

        :param keys: non-null columns identifying a series; if empty, the table is one series.
        :param order: sort columns that together are unique within a series.
        :param before: how many preceding rows expressions over :attr:`window` will need.
        :param after: how many following rows they will need.
        :param measure: a cheaper-to-read DataFrame covering most of ``df``, counted in its place.
        :param lengths: precomputed row counts, if available.
        """
        measure = df if measure is None else measure
        if not keys:
            keys = [_GLOBAL_KEY_COLUMN]
            # Always 0, but not a literal: constant folding would eliminate the join key.
            constant_key = F.hash(*order).bitwiseAND(0)
            df, measure = (
                frame.withColumn(_GLOBAL_KEY_COLUMN, constant_key)
                for frame in (df, measure)
            )

        keys, order = tuple(keys), tuple(order)
        frame = SeriesChunker(keys, order, before, after).cut(df, measure, lengths)
        return cls(frame, keys, order, is_cut=CHUNK_COLUMN in frame.columns)

    @property
    def rows(self) -> DataFrame:
        """The current result, without overlap rows or internal columns."""
        return self._trimmed().frame.drop(CHUNK_COLUMN, _GLOBAL_KEY_COLUMN)

    @property
    def window(self) -> WindowSpec:
        """The ordered window, valid within the ``before`` and ``after`` passed to :meth:`of`."""
        partition_keys = [*self.keys, CHUNK_COLUMN] if self.is_cut else self.keys
        return Window.partitionBy(*partition_keys).orderBy(*self.order)

    def with_columns(self, columns: Mapping[str, Column]) -> Self:
        """Add columns. Expressions over :attr:`window` must be added before any other step."""
        return replace(self, frame=self.frame.withColumns(dict(columns)))

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``; later steps see only the matching rows."""
        return replace(self, frame=self._trimmed().frame.where(condition))

    def numbered(self, name: str = "row_no", *, total: str | None = None) -> Self:
        """Add a 1-based row number per series and, optionally, the series length as ``total``."""
        return self.running_sum(name, F.lit(1), total=total)

    def running_sum(
        self, name: str, value: Column, *, total: str | None = None
    ) -> Self:
        """Add the running sum of a non-null value and, optionally, the series sum as ``total``."""
        series = self._carrying(
            summaries={"_sum": F.sum(value)},
            carries={
                "_earlier": F.sum("_sum").over(self._earlier_pieces),
                "_all": F.sum("_sum").over(self._all_pieces),
            },
        )
        sums = {
            name: F.sum(value).over(self._so_far) + F.coalesce("_earlier", F.lit(0))
        }
        if total:
            sums[total] = F.coalesce("_all", F.sum(value).over(self._whole_piece))
        return series.with_columns(sums)._without("_earlier", "_all")

    def overall(
        self, name: str, agg_func: Callable[[Column], Column], value: Column
    ) -> Self:
        """Add an aggregate of the whole series to each row: ``F.min``, ``F.max`` or ``F.sum``."""
        series = self._carrying(
            summaries={"_part": agg_func(value)},
            carries={"_all": agg_func(F.col("_part")).over(self._all_pieces)},
        )
        result = F.coalesce("_all", agg_func(value).over(self._whole_piece))
        return series.with_columns({name: result})._without("_all")

    def forward_filled(self, *columns: str) -> Self:
        """Forward-fill nulls with the last non-null value; leading nulls remain null."""
        carry_columns = {column: f"_earlier_{column}" for column in columns}
        series = self._carrying(
            summaries={
                column: F.max_by(column, self._place_of(column)) for column in columns
            },
            carries={
                name: F.last(column, ignorenulls=True).over(self._earlier_pieces)
                for column, name in carry_columns.items()
            },
        )
        filled = {
            column: F.coalesce(
                F.last(column, ignorenulls=True).over(self._so_far), name
            )
            for column, name in carry_columns.items()
        }
        return series.with_columns(filled)._without(*carry_columns.values())

    def interpolated(self, *columns: str) -> Self:
        """Fill nulls by linear interpolation between the nearest values, based on row position.

        Trailing nulls are forward-filled; leading nulls remain null. Also adds two intermediate
        results: each row's 1-based ``position`` and, as ``first_<column>``, the position and
        value of the series' first non-null point.
        """
        position = F.col("position")
        points = {}
        neighbours = {}
        filled = {}
        temp_columns = []
        for column in columns:
            point, (left, right, first) = f"_point_{column}", _neighbour_column_names(
                column
            )
            points[point] = _make_point(position, F.col(column))
            neighbours |= {
                left: F.coalesce(previous_non_null(point, self.window), left),
                right: F.coalesce(next_non_null(point, self.window), right),
                first: F.coalesce(
                    first, F.first(point, ignorenulls=True).over(self._whole_piece)
                ),
            }
            interpolated_value = _interpolate_linear(
                F.col(left), F.col(right), position
            )
            filled[column] = F.coalesce(
                column, interpolated_value, F.col(left)["value"]
            )
            temp_columns += [point, left, right]
        series = self._with_points_of_other_pieces(columns).with_columns(points)
        return (
            series.with_columns(neighbours).with_columns(filled)._without(*temp_columns)
        )

    def _with_points_of_other_pieces(self, columns: Sequence[str]) -> Self:
        """Add ``position`` and the non-null points needed to interpolate across chunks.

        For each column, these are the nearest points before and after the chunk and the first
        point of the series. One aggregation is enough: points are found by their position within
        the chunk, then shifted by the chunk's offset.
        """
        position = F.col("position")
        chunk_offset = F.coalesce(F.sum("_rows").over(self._earlier_pieces), F.lit(0))
        summaries = {"_rows": F.count("*")}
        carries = {"_offset": chunk_offset}
        for column in columns:
            point, (left, right, first) = _make_point(
                position, F.col(column)
            ), _neighbour_column_names(column)
            summaries |= {left: F.max(point), right: F.min(point)}
            carries |= {
                left: F.max(_shift_point(left, chunk_offset)).over(
                    self._earlier_pieces
                ),
                right: F.min(_shift_point(right, chunk_offset)).over(
                    self._later_pieces
                ),
                first: F.min(_shift_point(right, chunk_offset)).over(self._all_pieces),
            }
        return (
            self._trimmed()
            .with_columns({"position": F.row_number().over(self.window).cast("bigint")})
            ._carrying(summaries, carries)
            .with_columns({"position": position + F.coalesce("_offset", F.lit(0))})
            ._without("_offset")
        )

    @property
    def _whole_piece(self) -> WindowSpec:
        return self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def _so_far(self) -> WindowSpec:
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def _all_pieces(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @property
    def _earlier_pieces(self) -> WindowSpec:
        return self._all_pieces.orderBy(CHUNK_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )

    @property
    def _later_pieces(self) -> WindowSpec:
        return self._all_pieces.orderBy(F.desc(CHUNK_COLUMN)).rowsBetween(
            Window.unboundedPreceding, -1
        )

    def _place_of(self, column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.struct(*self.order))

    def _without(self, *columns: str) -> Self:
        return replace(self, frame=self.frame.drop(*columns))

    def _trimmed(self) -> Self:
        """Drop the overlap rows copied from adjacent chunks."""
        if not self.is_cut or OVERLAP_COLUMN not in self.frame.columns:
            return self
        return replace(
            self, frame=self.frame.where(~F.col(OVERLAP_COLUMN)).drop(OVERLAP_COLUMN)
        )

    def _carrying(
        self, summaries: Mapping[str, Column], carries: Mapping[str, Column]
    ) -> Self:
        """Add ``carries``, window expressions over the per-chunk ``summaries``, to each row.

        The added columns are null for a series that is not split.
        """
        series = self._trimmed()
        if not self.is_cut:
            return series.with_columns({name: F.lit(None) for name in carries})
        chunk_keys = [*self.keys, CHUNK_COLUMN]
        carry_df = (
            series.frame.where(F.col(CHUNK_COLUMN).isNotNull())
            .groupBy(*chunk_keys)
            .agg(*(expr.alias(name) for name, expr in summaries.items()))
            .select(*chunk_keys, *(expr.alias(name) for name, expr in carries.items()))
        )
        # Materialise the summaries; otherwise each later step would double the query plan's size.
        carry_df = broadcast_if_small(carry_df, "piece-summaries")
        return replace(self, frame=series.frame.join(carry_df, chunk_keys, "left"))


def _neighbour_column_names(column: str) -> tuple[str, str, str]:
    return f"_left_{column}", f"_right_{column}", f"first_{column}"


def _make_point(position: Column, value: Column) -> Column:
    return F.when(
        value.isNotNull(), F.struct(position.alias("position"), value.alias("value"))
    )


def _shift_point(point: str, offset: Column) -> Column:
    return _make_point(F.col(point)["position"] + offset, F.col(point)["value"])


def _interpolate_linear(left: Column, right: Column, position: Column) -> Column:
    rise = right["value"] - left["value"]
    run = right["position"] - left["position"]
    return left["value"] + rise * (position - left["position"]) / run
