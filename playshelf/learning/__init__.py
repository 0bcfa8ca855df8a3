"""MLlib models trained on all user libraries or on the full catalog."""

RANDOM_SEED = 7
HOLDOUT_MODULUS = 7


def held_out(*id_columns: str) -> str:
    """Return a SQL predicate for the holdout set: rows whose ids sum to a multiple of ``HOLDOUT_MODULUS``."""
    remainders = " + ".join(
        f"pmod({column}, {HOLDOUT_MODULUS})" for column in id_columns
    )
    return f"(({remainders}) % {HOLDOUT_MODULUS} = 0)"
