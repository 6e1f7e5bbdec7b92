"""Sample configuration and training hyperparameters."""

from dataclasses import dataclass

SEED = 42


@dataclass(frozen=True)
class SampleSpec:
    """Feature and target configuration for a sample.

    Attributes:
        length: number of calendar days of highs in a window.
        horizon: number of days from the window's end date to its target.
        news_windows: number of trailing windows, including the current one, whose end dates supply news.
        news_items: maximum number of headlines per sample.
    """

    length: int = 31
    horizon: int = 1
    news_windows: int = 6
    news_items: int = 10

    def __post_init__(self) -> None:
        _validate_minimums(self, length=2, horizon=1, news_windows=1, news_items=1)

    @property
    def span(self) -> int:
        """Number of days from a window's start date to its target."""
        return self.length - 1 + self.horizon

    @property
    def width(self) -> int:
        """Length of the feature vector: highs, news labels, news confidences and the variance."""
        return self.length + 2 * self.news_items + 1

    @property
    def news_positions(self) -> range:
        """Zero-based indices of the news labels and confidences in the feature vector."""
        return range(self.length, self.width - 1)


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters for training a network.

    Attributes:
        shards: number of data shards, each of which trains its own copy of the weights.
        rounds: number of weight-averaging rounds.
        steps: number of full-batch Adam steps per shard in each round.
        learning_rate: Adam's step size.
        seed: random seed for the split, shard assignment and any random weight initialization.
    """

    shards: int = 15
    rounds: int = 100
    steps: int = 5
    learning_rate: float = 0.01
    seed: int = SEED

    def __post_init__(self) -> None:
        _validate_minimums(self, shards=1, rounds=0, steps=0, learning_rate=0)


def _validate_minimums(settings: object, **minimums: int) -> None:
    for name, minimum in minimums.items():
        if getattr(settings, name) < minimum:
            raise ValueError(
                f"{name} must be at least {minimum}, not {getattr(settings, name)}"
            )


DEFAULT_SPEC = SampleSpec()
DEFAULT_SCHEDULE = TrainingSchedule()
