"""Classification task definition and the built-in accident severity task."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

SEED = 42

# Reserved names of the columns added during splitting, training and scoring.
_ADDED_COLUMNS = frozenset(
    "split fold role n_rows class_no model actual predicted probabilities margins".split()
)


@dataclass(frozen=True)
class Task:
    """A classification task: its key, feature and label columns, and the valid class labels.

    `key` must be unique because splits and folds are assigned by hashing it.
    """

    key: str
    features: tuple[str, ...]
    label: str
    classes: tuple[int, ...]
    class_names: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not all(name.isidentifier() for name in self.columns):
            raise ValueError(f"column names must be plain identifiers: {self.columns}")
        if conflicts := _ADDED_COLUMNS.intersection(
            name.lower() for name in self.columns
        ):
            raise ValueError(
                f"rename the columns {sorted(conflicts)}; the library adds its own"
            )
        if list(self.classes) != sorted(set(self.classes)):
            raise ValueError(f"classes must be distinct and ascending: {self.classes}")

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.features, self.label)

    @property
    def names(self) -> dict[int, str]:
        """Class names by code, defaulting to the code as a string if `class_names` is empty."""
        return dict(
            zip(self.classes, self.class_names or map(str, self.classes), strict=True)
        )

    def class_no(self) -> Column:
        """Return the zero-based index of a row's label in `classes`."""
        return array_position(lit(list(self.classes)), col(self.label)).cast("int") - 1

    def is_complete(self) -> Column:
        return expr(" AND ".join(f"{name} IS NOT NULL" for name in self.features))

    def is_labelled(self) -> Column:
        label = col(self.label)
        return label.isNotNull() & label.isin(*self.classes)

    def is_usable(self) -> Column:
        return self.is_complete() & self.is_labelled()

    def complete(self, df: DataFrame) -> DataFrame:
        """Filter to rows valid for scoring: those with no null features."""
        return df.filter(self.is_complete())

    def usable(self, df: DataFrame) -> DataFrame:
        """Filter to rows valid for training: those with no null features and a valid label."""
        return df.filter(self.is_usable())


# The nine features in model input order, mapped to their keys in scoring requests.
REQUEST_KEYS = {
    "hour_of_day": "hour",
    "speed_limit_kmh": "speed",
    "weather_condition": "weather",
    "road_type": "road_type",
    "light_condition": "light",
    "number_of_vehicles": "vehicles",
    "alcohol_involved": "alcohol",
    "seatbelt_worn": "seatbelt",
    "road_surface": "road_surface",
}
FEATURES = tuple(REQUEST_KEYS)
LABEL = "accident_severity"
CLASSES = SLIGHT, SERIOUS, FATAL = 0, 1, 2
ACCIDENTS = Task(
    "accident_id", FEATURES, LABEL, CLASSES, ("Slight", "Serious", "Fatal")
)

# Model keys used in requests, mapped to their display names in result files.
MODEL_NAMES = {"rf": "Random Forest", "svm": "SVM (RBF)", "nn": "Neural Network"}
DEFAULT_MODEL = "rf"

# Metrics stored for each model in a result file.
METRICS = ("accuracy", "cv_accuracy", "f1", "precision", "recall")


@dataclass(frozen=True)
class FeatureSpec:
    """Data dictionary entry with a feature's codes, their labels and their sampling weights."""

    feature: str
    codes: list[int]
    code_labels: list[str]
    draw_shares: list[float]
