"""Column groups and schemas for all input and output tables."""

from dataclasses import dataclass
from zlib import crc32

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Model inputs in the order that samples and saved networks use: sensor statistics, then weather and air quality.
CHANNELS = (
    "hr_mean",
    "hr_std",
    "hr_min",
    "hr_max",
    "steps_sum",
    "steps_mean",
    "intensity_mean",
)
CONTEXT_COLUMNS = (
    "temperature",
    "humidity",
    "pressure",
    "pm2_5",
    "pm10",
    "o3",
    "no2",
    "co",
)

# Smartwatch measurements and daily questionnaire fields.
MEASURES = ("hr", "steps", "intensity")
SYMPTOMS = ("daily_night_symp", "daily_day_symp", "daily_limit_activity")
INHALER_COLUMN = "daily_relief_inhaler"

SPLITS = ("train", "val", "test")
HISTORY_STEPS = 20

DAY_KEY = ("user_key", "date")
BUCKET_KEY = ("user_key", "datetime")
FEATURE_ORDER = ("datetime", "env_id")
FEATURE_KEY = ("user_key", *FEATURE_ORDER)
SAMPLE_KEY = ("user_key", "anchor_no")


@dataclass(frozen=True)
class SampleDesign:
    """Sample definition: ``steps`` rows of ``channels``, the next row's ``context``, and a later row's ``target``.

    The target is taken ``shift`` rows after the context row. The defaults match the study.
    """

    steps: int = HISTORY_STEPS
    shift: int = 1
    target: str = "event_attack_window"
    channels: tuple[str, ...] = CHANNELS
    context: tuple[str, ...] = CONTEXT_COLUMNS

    def __post_init__(self) -> None:
        for name in ("channels", "context"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if self.steps < 2 or self.shift < 0 or not self.channels or not self.context:
            raise ValueError(
                "A sample needs two steps, a shift of 0 or more, a channel and a context column"
            )
        if len({*self.inputs, *FEATURE_KEY}) < len(self.inputs) + len(FEATURE_KEY):
            raise ValueError(
                "A column can be an input only once, and a key column not at all"
            )

    @property
    def inputs(self) -> tuple[str, ...]:
        """Input column names: the channels followed by the context columns."""
        return self.channels + self.context

    @property
    def label(self) -> str:
        """Name prefix for this design's outputs; empty for the default study design."""
        has_custom_layout = self != SampleDesign(target=self.target)
        target_prefix = "" if self.target == SampleDesign.target else f"{self.target}_"
        return target_prefix + (
            f"{crc32(repr(self).encode()):08x}_" if has_custom_layout else ""
        )


STUDY_DESIGN = SampleDesign()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


READINGS = build_schema(
    user_key=LONG, date=INT, time=STRING, **dict.fromkeys(MEASURES, DOUBLE)
)
SYNCED_READINGS = build_schema(READINGS, synced_at=TIMESTAMP)
UPLOADS = build_schema(file_id=LONG, file_name=STRING, content=STRING)
ENVIRONMENT = build_schema(
    env_id=LONG, user_key=LONG, date=INT, **dict.fromkeys(CONTEXT_COLUMNS, DOUBLE)
)
QUESTIONNAIRE = build_schema(
    entry_id=LONG,
    user_key=LONG,
    date=INT,
    **dict.fromkeys(SYMPTOMS, BOOLEAN),
    **{INHALER_COLUMN: DOUBLE},
)
SUBMITTED_QUESTIONNAIRE = build_schema(QUESTIONNAIRE, submitted_at=TIMESTAMP)
RAW_TABLES = {
    "watch_readings": SYNCED_READINGS,
    "daily_environment": ENVIRONMENT,
    "daily_questionnaire": SUBMITTED_QUESTIONNAIRE,
}
SPLIT_ASSIGNMENT = build_schema(user_key=LONG, split=STRING)
PREDICTIONS = build_schema(
    model=STRING, split=STRING, user_key=LONG, anchor_ts=TIMESTAMP, y=INT, score=DOUBLE
)
TENSORS = build_schema(
    tensor_name=STRING, dims=ArrayType(INT), weights=ArrayType(FloatType())
)

COMBINED_READINGS = build_schema(
    build_schema(file_id=LONG), READINGS, datetime=TIMESTAMP
)
BUCKETS = build_schema(
    user_key=LONG, datetime=TIMESTAMP, **dict.fromkeys(CHANNELS, DOUBLE)
)
LABELS = build_schema(entry_id=LONG, user_key=LONG, date=INT, asthma_attack=INT)
FEATURES = build_schema(
    user_key=LONG,
    datetime=TIMESTAMP,
    env_id=LONG,
    **dict.fromkeys(CHANNELS, DOUBLE),
    date=INT,
    **dict.fromkeys(CONTEXT_COLUMNS, DOUBLE),
    hour=INT,
    is_night=INT,
    is_day=INT,
    hr_diff=DOUBLE,
    steps_diff=DOUBLE,
    hr_rolling_mean=DOUBLE,
    hr_rolling_std=DOUBLE,
    hr_spike=INT,
    activity_level=DOUBLE,
    hr_anomaly=INT,
    night_anomaly=INT,
    day_anomaly=INT,
    anomaly_count_1h=INT,
    anomaly_count_3h=INT,
    hr_range=DOUBLE,
    hr_cv=DOUBLE,
    steps_intensity=DOUBLE,
    hr_user_mean=DOUBLE,
    hr_user_std=DOUBLE,
    hr_zscore=DOUBLE,
    hr_mean_lag_1=DOUBLE,
    steps_lag_1=DOUBLE,
    hr_mean_lag_2=DOUBLE,
    steps_lag_2=DOUBLE,
    hr_mean_lag_4=DOUBLE,
    steps_lag_4=DOUBLE,
    pm25_hr=DOUBLE,
    humidity_hr=DOUBLE,
    temp_hr=DOUBLE,
    event_attack=INT,
    event_attack_window=INT,
)
LABELLED_FEATURES = build_schema(FEATURES, entry_id=LONG, asthma_attack=INT)
SAMPLES = build_schema(
    user_key=LONG,
    anchor_no=LONG,
    anchor_ts=TIMESTAMP,
    split=STRING,
    x_time=ArrayType(ArrayType(DOUBLE)),
    x_env=ArrayType(DOUBLE),
    y=INT,
)
SCALER_STATISTICS = build_schema(
    column_name=STRING, scaler=STRING, n_rows=LONG, mean=DOUBLE, scale=DOUBLE
)
SAVED_SCORES = build_schema(
    model=STRING, user_key=LONG, anchor_ts=TIMESTAMP, y=INT, score=DOUBLE
)
