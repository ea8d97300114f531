"""Business rules for awarding scholarships and platform access based on grades."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MeritRules:
    """Merit ranking configuration. The defaults reflect the current policy.

    Attributes:
        pools: Scholarship percentage for rank 1, 2 and so on. Tied rows split their pool.
        excluded_semester1: IDs of subjects excluded in semester 1.
        excluded_semester2: IDs of subjects excluded in semester 2.
        own_semester: Divide by the credit hours of the row's own semester. Otherwise, a class that spans
            both semesters uses its semester-1 hours as the divisor for both.
        per_term: Rank each year and semester separately instead of together.
        raise_from: Lowest access score that is raised to the pass mark, or None to disable the adjustment.
        pass_mark: Minimum access score required for the learning platform.
        fail_on_zero_hours: Raise an error on division by zero hours instead of returning a null average.
    """

    # The school's scholarship pools, excluded subjects and access thresholds.
    pools: tuple[float, ...] = (70.0, 50.0, 30.0)
    excluded_semester1: tuple[int, ...] = (448, 2627, 3528, 441)
    excluded_semester2: tuple[int, ...] = (448, 441)
    own_semester: bool = False
    per_term: bool = False
    raise_from: float | None = 7.75
    pass_mark: float = 8.0
    fail_on_zero_hours: bool = True

    @property
    def cohort(self) -> list[str]:
        """The grouping columns for rows that compete for the same scholarships."""
        return (
            ["course_id", "series", "year", "semester"]
            if self.per_term
            else ["course_id", "series"]
        )

    @property
    def lowest_passing_score(self) -> float:
        """The lowest score that grants access, including scores raised to the pass mark."""
        return (
            self.pass_mark
            if self.raise_from is None
            else min(self.raise_from, self.pass_mark)
        )


DEFAULT_RULES = MeritRules()
