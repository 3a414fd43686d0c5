"""Selection and split settings for a curated corpus."""

from dataclasses import dataclass

from longfolio.functions.ordering import DEFAULT_SEED
from longfolio.operators.sampling import TRAIN_FRACTION, VAL_FRACTION_OF_REST
from longfolio.operators.selection import SELECTED_PAPERS, TOKEN_BUDGET


@dataclass(frozen=True)
class Recipe:
    """Configuration for selecting the longest papers and splitting them randomly.

    ``papers`` is the number of papers to select and ``budget`` is the token limit per paper.
    ``train_share`` of the selected ids go to train, ``val_share_of_rest`` of the remaining ids go
    to val, and the rest go to test.
    """

    budget: int = TOKEN_BUDGET
    papers: int = SELECTED_PAPERS
    train_share: float = TRAIN_FRACTION
    val_share_of_rest: float = VAL_FRACTION_OF_REST
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.budget < 1 or self.papers < 1:
            raise ValueError("the budget and the number of papers must be positive")
        if not (0 <= self.train_share <= 1 and 0 <= self.val_share_of_rest <= 1):
            raise ValueError("shares must lie between 0 and 1")


DEFAULT_RECIPE = Recipe()
