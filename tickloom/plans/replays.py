"""Helpers for replaying a capture, either in a single run or as incremental deliveries."""

from tickloom.streaming.runner import Run

# The default cutoffs produce three deliveries: before, on and after 2024-03-07.
DELIVERY_CUTOFFS = ("2024-03-07", "2024-03-08")


def until_done(base_dir: str) -> Run:
    """Return a run that checkpoints under ``base_dir`` and stops once all available input is processed."""
    return Run(f"{base_dir}/progress", until_done=True)


def delivery_no_sql(time_col: str) -> str:
    """Build a DuckDB SQL expression for a row's 1-based delivery number."""
    return (
        "(1"
        + "".join(
            f" + ({time_col} >= TIMESTAMP '{cutoff}')::INT"
            for cutoff in DELIVERY_CUTOFFS
        )
        + ")"
    )
