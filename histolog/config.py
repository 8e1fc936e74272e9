"""Site codes, time zone and constants of the translation.

Every rule reads its codes and numbers from one frozen :class:`Config`, so a
site with other codes can pass its own instance.  The defaults are the values of
the laboratory the event log was designed for.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Config:
    # Zone in which the information system writes its local wall-clock times.
    source_zone: str = "Europe/Oslo"
    target_zone: str = "UTC"

    # Accessioning (activity 20): registration code, manual requisition code and category.
    registration_code: str = "AO"
    manual_code: str = "ERF"
    manual_category: str = "2"

    # Grossing (activity 30): category, action code and the two info values.
    grossing_category: str = "934"
    grossing_code: str = "RE"
    macro_info: str = "MAKRO"
    remacro_info: str = "NYMAKRO"

    # Archive (31) and retrieval (32) codes; archive location pattern.
    archive_code: str = "ARCH"
    retrieval_code: str = "DELA"
    archive_pattern: str = r"\S+ \S+ \d+ RESTMAT"

    # Lifecycle codes shared by several activities.
    start_code: str = "START"
    stop_code: str = "STOP"

    # Processing (40): category and duration pattern ("<hours> timer", decimal comma).
    processing_category: str = "FREM"
    duration_pattern: str = r"(\d+(,\d+)?) timer"

    # Decalcification (41).
    decalcination_category: str = "DEKAL"

    # Embedding (50, 51) categories, the manual status, and coordination (59).
    embedding_categories: tuple = ("STØP", "IN_ATEK2_HBE")
    manual_embedding_status: str = "STØP"
    coordination_category: str = "KOORD"

    # Sectioning (60).
    sectioning_category: str = "SECT"
    open_start_departments: tuple = ("SNHIST", "SNHISTSTOR")
    skip_department: str = "SNMOLP"
    quick_below_seconds: int = 30
    doubling_below_seconds: int = 900
    threshold_multiplier: int = 2
    time_per_item_cap_seconds: int = 1800

    # Staining (70, 71, 72) and scanning (85).
    staining_category: str = "FARG"
    automatic_staining_status: str = "IN-TTHIST"
    manual_staining_status: str = "FARGE"
    ihc_statuses: tuple = ("IN_DAKO_HBE", "IN_BENCH")
    automatic_staining_minutes: int = 25
    scanning_category: str = "SKAN"
    scanning_minutes: int = 30

    # Dispatch to a pathologist (80, 81).
    dispatch_codes: tuple = ("PAT_DAN", "PAT_EAN")

    # lab_ref of a department status; anything else is histology (0).
    department_labs: dict = field(
        default_factory=lambda: {"SNIMM": 2, "SNNYRE": 3, "SNNEVRO": 4, "SNMOLP": 5}
    )
    ihc_lab: int = 2
    histology_lab: int = 0

    # Width of the time buckets that split one actor's timeline into bounded tasks.
    timeline_bucket_hours: int = 1


DEFAULT = Config()

# Activity codes written to event_name.
ACCESSIONING = 20
GROSSING = 30
CONTAINER_ARCHIVED = 31
CONTAINER_RETRIEVED = 32
PROCESSING = 40
DECALCINATION = 41
MANUAL_EMBEDDING = 50
AUTOMATIC_EMBEDDING = 51
EMBEDDING_COORDINATION = 59
SECTIONING = 60
AUTOMATIC_STAINING = 70
MANUAL_STAINING = 71
IHC_STAINING = 72
CASE_ASSIGNMENT = 80
CASE_REASSIGNMENT = 81
SCANNING = 85

# event_type values.
INSTANT = 0
START = 1
FINISH = 2

# token_type values.
CASE_TOKEN = 0
BLOCK_TOKEN = 2
SLIDE_TOKEN = 3

REVISION = 2
