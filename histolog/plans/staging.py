"""One pass over the audit table that feeds every activity rule.

The translation has a dozen rule families, several of which look at their rows
more than once.  Reading the audit table once per use would scan the whole
table dozens of times.  Instead one job selects the rows some rule can use,
computes their UTC time, tags each with its rule families and writes them
partitioned by family; every rule then reads only its own partition (partition
pruning), which is a small slice of the table.  A row that feeds two families
(an archive action on a scanned slide) is written to both partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histolog.config import DEFAULT, Config
from histolog.schema import EVENT_COLUMNS
from histolog.session import input_bytes, new_output_dir


def _eq(c: str, v) -> Column:
    return F.col(c) == F.lit(v)


def family_predicates(cfg: Config = DEFAULT) -> dict[str, Column]:
    """The rows each rule family reads."""
    return {
        "accessioning": _eq("eventid", cfg.registration_code)
        | (_eq("eventid", cfg.manual_code) & _eq("eventcategory", cfg.manual_category)),
        "grossing": _eq("eventcategory", cfg.grossing_category),
        "archive": F.col("eventid").isin(cfg.archive_code, cfg.retrieval_code),
        "processing": _eq("eventcategory", cfg.processing_category) & _eq("eventid", cfg.start_code),
        "decalcination": _eq("eventcategory", cfg.decalcination_category),
        "embedding": F.col("eventcategory").isin(*cfg.embedding_categories),
        "coordination": _eq("eventcategory", cfg.coordination_category) & _eq("eventid", cfg.stop_code),
        "sectioning": _eq("eventcategory", cfg.sectioning_category) & _eq("eventid", cfg.stop_code),
        "staining": _eq("eventcategory", cfg.staining_category),
        "scanning": _eq("eventcategory", cfg.scanning_category),
        "dispatch": F.col("eventid").isin(*cfg.dispatch_codes),
    }


#: Number of files that a task may write at the same time instead of sorting its rows first.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def stage_events(events: DataFrame, path: str, cfg: Config = DEFAULT) -> DataFrame:
    """Write the rule-relevant rows of ``events`` (with ``happened_at``) partitioned by family.

    Each task writes its own rows to one file per family, all open at once, so that no row has to be
    shuffled or sorted before it is written.
    """
    preds = family_predicates(cfg)
    families = F.array_compact(F.array(*[F.when(p, F.lit(name)) for name, p in preds.items()]))
    tagged = events.select(*EVENT_COLUMNS, "happened_at", F.explode(families).alias("_family"))
    conf = events.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, str(max(int(before), len(preds))))
    try:
        tagged.write.option("compression", "zstd").partitionBy("_family").parquet(path)
    finally:
        conf.set(OPEN_FILES, before)
    return events.sparkSession.read.schema(tagged.schema).parquet(path)


class Families:
    """Access to the rows of one rule family: staged partitions, or filters over ``events``."""

    def __init__(self, events: DataFrame, staged: DataFrame | None = None, cfg: Config = DEFAULT):
        self.events = events
        self.staged = staged
        self.preds = family_predicates(cfg)

    def __call__(self, name: str) -> DataFrame:
        if self.staged is None:
            return self.events
        return self.staged.where(F.col("_family") == F.lit(name)).drop("_family")

    @property
    def is_staged(self) -> bool:
        return self.staged is not None


STAGE_ABOVE_BYTES = 1 << 30


def should_stage(events: DataFrame, threshold: int = STAGE_ABOVE_BYTES) -> bool:
    """Stage when re-reading the audit files would cost more than one staged copy.

    Small inputs are cheaper to filter again per rule than to write once.
    """
    return input_bytes(events) > threshold


def staged_families(events: DataFrame, cfg: Config = DEFAULT) -> Families:
    """Stage ``events`` under the session's shared folder and return family access."""
    path = new_output_dir(events.sparkSession, "staged_events")
    return Families(events, stage_events(events, path, cfg), cfg)

