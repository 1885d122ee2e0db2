"""Split long ordered series into evenly sized chunks that overlap by a few rows."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.keyed import broadcast_if_small

CHUNK_ROWS_SETTING = "spark.tickloom.series.pieceRows"
# A series up to this length is not split unless it exceeds twice the average rows per core.
SHORT_SERIES_ROWS = 100_000
MIN_CHUNK_ROWS = 10_000
MAX_CHUNK_ROWS = 2_000_000
CHUNKS_PER_CORE = 32
# Maximum number of chunk boundaries; chunks grow past MAX_CHUNK_ROWS to stay within it. This
# limits the boundaries and chunk summaries, which are broadcast, regardless of table size.
MAX_CUTS = 100_000
SAMPLES_PER_CHUNK = 256

# Zero-based index of the row's chunk, or null if the series is not split.
CHUNK_COLUMN = "_piece"
# Whether the row is an overlap copy from an adjacent chunk.
OVERLAP_COLUMN = "_overlap"


class SeriesLengths(NamedTuple):
    """The total row count across all series and the row count of the longest one."""

    total: int
    longest: int


@dataclass(frozen=True)
class SeriesChunker:
    """Splits series so each row's chunk has ``before`` preceding and ``after`` following rows."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    before: int
    after: int

    def cut(
        self, df: DataFrame, sizing_df: DataFrame, lengths: SeriesLengths | None = None
    ) -> DataFrame:
        """Add CHUNK_COLUMN and OVERLAP_COLUMN if any series in ``sizing_df`` needs splitting."""
        if lengths is None:
            series_counts = sizing_df.groupBy(*self.keys).count()
            lengths = series_counts.agg(F.sum("count"), F.max("count")).first()
        total_rows, max_series_rows = (n or 0 for n in lengths)
        chunk_size = _get_chunk_size(df.sparkSession, total_rows, max_series_rows)
        if max_series_rows <= chunk_size:
            return df

        max_boundaries = 2 * max_series_rows // chunk_size
        boundaries = broadcast_if_small(
            self._find_cuts(sizing_df, chunk_size, max_boundaries), "cuts"
        )
        with_boundaries = df.join(boundaries, list(self.keys), "left")
        return self._lend(self._place(with_boundaries, max_boundaries)).drop("_cuts")

    def _find_cuts(
        self, df: DataFrame, chunk_size: int, max_boundaries: int
    ) -> DataFrame:
        """Return up to ``max_boundaries`` sorted chunk boundaries for each long series.

        Boundaries are chosen from a hash-based sample of a few hundred rows per chunk, small
        enough for one task to sort. Since samples are actual rows, they also define the overlap:
        a range extending ``before`` samples back contains at least that many rows. Omitting a
        boundary only makes a chunk larger; it never changes the result.
        """
        stride = max(self.before, self.after, min(SAMPLES_PER_CHUNK, chunk_size))
        rows_per_sample = -(-chunk_size // stride)
        is_sampled = (
            F.pmod(F.xxhash64(*self.keys, *self.order), F.lit(rows_per_sample)) == 0
        )
        sample_window = Window.partitionBy(*self.keys).orderBy("start")
        boundary = F.struct(
            "start",
            F.lag("start", self.before).over(sample_window).alias("overlap_from"),
            F.lead("start", self.after).over(sample_window).alias("overlap_until"),
        )
        boundary_no = F.col("_markers_before") / stride
        return (
            df.where(is_sampled)
            .select(*self.keys, F.struct(*self.order).alias("start"))
            .withColumns(
                {
                    "_cut": boundary,
                    "_markers_before": F.row_number().over(sample_window) - 1,
                }
            )
            .where(
                (boundary_no == F.floor(boundary_no))
                & boundary_no.between(1, max_boundaries)
            )
            .limit(MAX_CUTS)
            .groupBy(*self.keys)
            .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        )

    def _place(self, df: DataFrame, max_boundaries: int) -> DataFrame:
        """Assign each row a chunk index by binary search of the boundaries.

        The index is the number of boundaries at or before the row, using one projection per bit.
        """
        assigned = df.withColumn(CHUNK_COLUMN, F.when(F.col("_cuts").isNotNull(), 0))
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate = F.col(CHUNK_COLUMN) + (1 << bit)
            is_at_or_after = F.get("_cuts", candidate - 1)["start"] <= F.struct(
                *self.order
            )
            assigned = assigned.withColumn(
                CHUNK_COLUMN,
                F.when(is_at_or_after, candidate).otherwise(F.col(CHUNK_COLUMN)),
            )
        return assigned

    def _lend(self, df: DataFrame) -> DataFrame:
        """Replicate rows near a boundary into the adjacent chunk and flag the copies as overlap."""
        sort_key = F.struct(*self.order)
        chunk = F.col(CHUNK_COLUMN)
        first_chunk = last_chunk = chunk
        if self.after:
            overlap_end = F.get("_cuts", chunk - 1)["overlap_until"]
            first_chunk -= F.when(
                (chunk > 0) & (overlap_end.isNull() | (sort_key < overlap_end)), 1
            ).otherwise(0)
        if self.before:
            last_chunk += F.when(
                sort_key >= F.get("_cuts", chunk)["overlap_from"], 1
            ).otherwise(0)
        # The explode is needed even without overlap: it blocks predicate pushdown through the
        # binary search, where downstream filter expressions would triple in size with every bit.
        replicated = df.withColumn(
            "_goes_to", F.explode_outer(F.sequence(first_chunk, last_chunk))
        )
        is_overlap = ~chunk.eqNullSafe(F.col("_goes_to"))
        return replicated.withColumns(
            {CHUNK_COLUMN: F.col("_goes_to"), OVERLAP_COLUMN: is_overlap}
        ).drop("_goes_to")


def _get_chunk_size(spark: SparkSession, total_rows: int, max_series_rows: int) -> int:
    """Return the configured chunk size, defaulting to a fraction of the rows per core."""
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism
    default_size = min(
        max(rows_per_core // CHUNKS_PER_CORE, MIN_CHUNK_ROWS), MAX_CHUNK_ROWS
    )
    if max_series_rows <= min(SHORT_SERIES_ROWS, 2 * rows_per_core):
        default_size = SHORT_SERIES_ROWS
    return max(
        int(spark.conf.get(CHUNK_ROWS_SETTING, str(default_size))),
        total_rows // MAX_CUTS + 1,
    )
