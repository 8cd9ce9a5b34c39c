"""Training, validation and test samples for the modelling jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdshort.columns import ALL_FEATURES, MAIN_HORIZON, Roles
from holdshort.jobs.airport import Airport
from holdshort.plans.datasets import select_by_role
from holdshort.session import checkpointed


@dataclass(frozen=True)
class Samples:
    """A checkpointed dataset and its splits."""

    all: DataFrame

    @classmethod
    def of(cls, dataset: DataFrame, roles: Roles = ALL_FEATURES) -> "Samples":
        return cls(
            checkpointed(
                select_by_role(
                    dataset, roles, "sample_id", "horizon", "t_predict", "t_taxi_end"
                )
            )
        )

    @property
    def train(self) -> DataFrame:
        return self.all.filter("dtype = 'TRAIN'")

    @property
    def validate(self) -> DataFrame:
        return self.all.filter("dtype = 'VALIDATE'")

    @property
    def test(self) -> DataFrame:
        return self.all.filter("dtype = 'TEST'")

    @property
    def known(self) -> DataFrame:
        """The TRAIN and VALIDATE splits combined."""
        return self.all.filter("dtype != 'TEST'")


def load_final_samples(spark: SparkSession, data_dir: str) -> Samples:
    """Load the samples for a final model: the main horizon for training, and the TEST rows of every horizon."""
    return Samples.of(
        Airport(spark, data_dir).dataset.filter(
            f"horizon = {MAIN_HORIZON} OR dtype = 'TEST'"
        )
    )


def load_main_samples(
    spark: SparkSession, data_dir: str, roles: Roles = ALL_FEATURES
) -> Samples:
    """Load the main-horizon samples used for model comparison and tuning."""
    return Samples.of(Airport(spark, data_dir).main_dataset, roles)
