"""Classify the role of a timetable column using only its cell values."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.operators.timetables import DOCUMENT_KEYS
from opsflow.scratch import materialize

OTHER_ROLE = "other"
N_FEATURES = 1 << 14
COLUMN_KEYS = [*DOCUMENT_KEYS, "col_no"]

# Tokenize a cell into its distinct characters (digits normalized to 0) plus a length bucket.
TOKENS_SQL = r"""array_append(
    array_distinct(split(regexp_replace(text, r'\p{Nd}', '0'), '')),
    'length ' || int(2 * log2(length(text) + 1)))"""


def predict_column_roles(cells: DataFrame) -> DataFrame:
    """Return a `predicted_role` for each column of the documents missing a required column.

    Naive Bayes is trained on the cells of accepted documents, labelled by their headers. Per-cell
    probabilities are summed by column (soft voting), so a whole column is never collected.
    """
    # Training cells need no column key, so identical ones are aggregated across documents.
    column_key = F.when(F.col("reason").isNotNull(), F.struct(*COLUMN_KEYS)).alias(
        "column"
    )
    eligible_cells = cells.filter("reason IS NULL OR reason = 'missing_column'")
    text_counts = materialize(
        eligible_cells.groupBy(
            column_key, F.col("role").alias("known_role"), "text"
        ).count()
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_FEATURES
    )
    features = hashing_tf.transform(
        text_counts.withColumn("tokens", F.expr(TOKENS_SQL))
    )
    training_cells = features.filter("column IS NULL").fillna(
        OTHER_ROLE, ["known_role"]
    )
    inference_cells = features.filter("column IS NOT NULL").select("column.*", "*")

    roles = sorted(
        role for (role,) in training_cells.select("known_role").distinct().collect()
    )
    if not roles:
        return inference_cells.groupBy(*COLUMN_KEYS, "known_role").agg(
            F.lit(OTHER_ROLE).alias("predicted_role")
        )
    label = F.array_position(F.lit(roles), F.col("known_role")) - 1
    model = NaiveBayes(weightCol="count").fit(training_cells.withColumn("label", label))
    role_scores = (
        f"(sum(chances[{n}] * count), '{role}' AS role)" for n, role in enumerate(roles)
    )
    return (
        model.transform(inference_cells)
        # Cast to decimal for a deterministic sum; floating-point addition is order-dependent.
        .withColumn(
            "chances", vector_to_array("probability").cast("array<decimal(10, 9)>")
        )
        .groupBy(*COLUMN_KEYS, "known_role")
        .agg(
            F.expr(f"array_max(array({', '.join(role_scores)})).role AS predicted_role")
        )
    )
