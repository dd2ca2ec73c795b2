"""Column lists and schemas shared by every stage."""

from pyspark.sql import types as T

# The five nutrition measures per 100 g, in the order that defines the axes of a feature vector.
FEATURES = ("energy_100g", "fat_100g", "carbohydrates_100g", "proteins_100g", "sugars_100g")

# The largest plausible value of each measure: kilocalories for energy, grams for the others.
MEASURE_LIMITS = dict(zip(FEATURES, (900.0, 100.0, 100.0, 100.0, 100.0), strict=True))

ID = "id"
PREDICTION = "prediction"
RUN_ID = "run_id"
RUN_TS = "run_ts"

# Text layout of a run time: local wall clock, whole seconds, no zone.
RUN_TS_FORMAT = "%Y-%m-%d %H:%M:%S"

# Longest run id or run time the prediction log accepts (VARCHAR(64) in the declared table).
RUN_TEXT_MAX = 64

# Typed product records as landed.
PRODUCT_ROWS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
        T.StructField("batch_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Raw CSV cells: every measure is still text.
RAW_CELLS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("id", T.StringType()),
        *[T.StructField(c, T.StringType()) for c in FEATURES],
    ]
)

# The clean feature table.
MART = T.StructType([T.StructField("id", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in FEATURES]])

# Stamped predictions as exported.
PREDICTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("run_ts", T.StringType()),
    ]
)

# The keyless prediction log.
PREDICTION_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_ts", T.StringType()),
    ]
)

# One row per landing attempt of a batch.
LOAD_MANIFEST = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("claimed_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
