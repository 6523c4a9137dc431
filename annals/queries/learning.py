"""Machine learning on the history: change prediction, segmentation and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from annals.learning.change_risk import predict_change_probabilities
from annals.learning.jumps import detect_counter_anomalies
from annals.learning.segments import segment
from annals.operators.timeline import current
from annals.profiles import ACTIVITY, COUNTERS, PROFILES
from annals.queries import inputs
from annals.sources.catalog import CatalogStore
from annals.sources.files import unique_name
from annals.workspace import new_folder


def predict_next_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active user's probability of getting a new version in the next monthly run."""
    return predict_change_probabilities(inputs.read_history(spark, data_dir))


def profile_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 5,
    centres_table: str | None = None,
) -> DataFrame:
    """Assign active users to activity segments and save the cluster centres to a catalog table."""
    profiles = current(inputs.read_history(spark, data_dir), PROFILES, ACTIVITY)
    segmentation = segment(profiles, PROFILES.keys, ACTIVITY, segments)
    table_name = centres_table or unique_name("segment_centres")
    CatalogStore(spark, table_name, new_folder(spark, "segment_centres")).publish(
        segmentation.centres
    )
    return segmentation.members


def suspicious_counter_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect counter increases or decreases in pending snapshots that exceed historical norms."""
    history = inputs.read_history(spark, data_dir)
    snapshots = inputs.snapshots(spark, data_dir)
    return detect_counter_anomalies(history, snapshots, PROFILES, COUNTERS)
