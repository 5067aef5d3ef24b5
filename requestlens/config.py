"""Defaults for the cleaning and analysis rules.

Every value here is a default: operators take it as a parameter so another
city or another ticket export can supply its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 41 columns of the raw export, as lower snake-case names, in export order.
RAW_COLUMNS: tuple[str, ...] = (
    "unique_key", "created_date", "closed_date", "agency", "agency_name",
    "complaint_type", "descriptor", "location_type", "incident_zip",
    "incident_address", "street_name", "cross_street_1", "cross_street_2",
    "intersection_street_1", "intersection_street_2", "address_type", "city",
    "landmark", "facility_type", "status", "due_date", "resolution_description",
    "resolution_action_updated_date", "community_board", "bbl", "borough",
    "x_coordinate_state_plane", "y_coordinate_state_plane",
    "open_data_channel_type", "park_facility_name", "park_borough",
    "vehicle_type", "taxi_company_borough", "taxi_pick_up_location",
    "bridge_highway_name", "bridge_highway_direction", "road_ramp",
    "bridge_highway_segment", "latitude", "longitude", "location",
)

# Columns a raw export must carry for cleaning to work at all.
REQUIRED_RAW_COLUMNS: tuple[str, ...] = (
    "unique_key", "created_date", "closed_date", "agency", "complaint_type",
    "incident_zip", "city", "borough", "latitude",
)

# Location and detail columns the analysis never uses (dropped by name).
UNUSED_COLUMNS: tuple[str, ...] = (
    "incident_address", "street_name", "cross_street_1", "cross_street_2",
    "intersection_street_1", "intersection_street_2", "landmark",
    "facility_type", "location_type", "resolution_description",
    "resolution_action_updated_date", "community_board", "bbl",
    "x_coordinate_state_plane", "y_coordinate_state_plane",
    "park_facility_name", "park_borough", "vehicle_type",
    "taxi_company_borough", "taxi_pick_up_location", "bridge_highway_name",
    "descriptor", "bridge_highway_direction", "road_ramp",
    "bridge_highway_segment", "location", "address_type",
)

# Raw columns the cleaned table is built from; the sparse-column step never drops them.
CLEANING_SOURCE_COLUMNS: tuple[str, ...] = (
    "unique_key", "created_date", "closed_date", "agency", "agency_name",
    "complaint_type", "incident_zip", "city", "status", "borough",
    "open_data_channel_type", "latitude", "longitude",
)

# The cleaned table: 25 columns in their fixed order, with their types.
CLEANED_SCHEMA: tuple[tuple[str, str], ...] = (
    ("unique_key", "string"),
    ("closing_timestamp", "bigint"),
    ("creation_timestamp", "bigint"),
    ("time_to_resolve_in_hrs", "double"),
    ("agency", "string"),
    ("agency_name", "string"),
    ("open_data_channel_type", "string"),
    ("status", "string"),
    ("complaint_type", "string"),
    ("borough", "string"),
    ("creation_month", "int"),
    ("creation_day", "int"),
    ("creation_hour", "int"),
    ("closing_month", "int"),
    ("closing_day", "int"),
    ("closing_hour", "int"),
    ("issue_category", "string"),
    ("incident_zip", "string"),
    ("city", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("created_date", "string"),
    ("creation_time", "string"),
    ("closed_date", "string"),
    ("closing_time", "string"),
)
CLEANED_COLUMNS: tuple[str, ...] = tuple(name for name, _ in CLEANED_SCHEMA)

# Date layouts of the export, tried in this order; the first valid reading wins.
DATE_FORMATS: tuple[str, ...] = (
    "MM/dd/yyyy hh:mm:ss a",
    "dd/MM/yyyy hh:mm:ss a",
    "MM/dd/yyyy HH:mm:ss",
    "dd/MM/yyyy HH:mm:ss",
)

# Three-letter month labels, January first.
MONTH_LABELS: tuple[str, ...] = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

# Default taxonomy when no complaint-type table is given: the 13 listed
# complaint types of each issue category.
DEFAULT_TAXONOMY: dict[str, tuple[str, ...]] = {
    "HOUSE_HOLD_CLEANING_ISSUES": (
        "HEAT/HOT WATER", "Request Large Bulky Item Collection",
        "UNSANITARY CONDITION", "Water System", "PLUMBING", "PAINT/PLASTER",
        "WATER LEAK",
    ),
    "VEHICLES_AND_PARKING_ISSUES": ("Illegal Parking", "Blocked Driveway"),
    "NOISE_ISSUES": (
        "Noise - Residential", "Noise", "Noise - Commercial",
        "Noise - Street/Sidewalk",
    ),
}

# Default ZIP ranges when no range table is given: borough, and the open
# interval (low, high) of ZIP codes that belong to it (both ends excluded).
DEFAULT_ZIP_RANGES: tuple[tuple[str, int, int], ...] = (
    ("BRONX", 10450, 10475),
    ("BROOKLYN", 11200, 11240),
    ("MANHATTAN", 10000, 10280),
    ("STATEN ISLAND", 10300, 10315),
    ("QUEENS", 11350, 11700),
)



@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the cleaning chain."""

    uppercase_columns: tuple[str, ...] = ("city", "borough")
    unused_columns: tuple[str, ...] = UNUSED_COLUMNS
    sparse_threshold: float = 0.25
    date_formats: tuple[str, ...] = DATE_FORMATS
    # Read only the first 19 characters with 24-hour layouts for timestamps and
    # durations, ignoring AM/PM, as older exports of these reports did; months,
    # days and hours of day still come from the full reading.
    ignore_meridiem: bool = False


@dataclass(frozen=True)
class ClusteringParams:
    """Parameters of the ZIP-code clustering."""

    k: int = 8
    seed: int = 123
    sweep_ks: tuple[int, ...] = tuple(range(2, 20))
    sample_fraction: float = 0.10
    sample_seed: int = 123
    max_iter: int = 300


@dataclass(frozen=True)
class ModelParams:
    """Parameters of the resolution-time models."""

    split_seed: int = 12345
    train_share: float = 0.8
    fold_seed: int = 54321
    num_folds: int = 3
    linear_reg_params: tuple[float, ...] = (0.1, 0.01)
    linear_max_iters: tuple[int, ...] = (100, 200, 300)
    boosted_max_iters: tuple[int, ...] = (10, 20)
    forest_num_trees: tuple[int, ...] = (70, 120)
    max_depth: int = 5
    step_size: float = 0.1
    tree_seed: int = 2024
    parallelism: int = 4
    categorical_columns: tuple[str, ...] = field(
        default=("agency", "borough", "complaint_type", "open_data_channel_type")
    )
    calendar_columns: tuple[str, ...] = ("creation_month", "creation_day", "creation_hour")
