"""The satellites' rule in plain Python, over stage rows held as dictionaries."""

from __future__ import annotations

COMMON = ("effective_date", "load_date", "record_source")


def satellite(stage: list[dict], key: str, diff: str, payload: tuple, cumulative: bool = True, runs: list[int] | None = None) -> dict[int, list[tuple]]:
    """Rows that each yearly run adds: those of the stage so far (or of the
    year alone) whose key does not presently have their hashdiff. ``runs`` lists
    the years in the order that they run, by default each once."""
    columns = (key, diff, *payload, *COMMON)
    newest, added = {}, {}
    for year in runs or sorted({row["year"] for row in stage}):
        offered = {tuple(r[c] for c in columns) for r in stage if r[key] and (r["year"] == year or cumulative and r["year"] < year)}
        new = [r for r in offered if r[1] not in newest.get(r[0], (None, ()))[1]]
        added[year] = added.get(year, []) + new
        for row in new:
            date, diffs = newest.get(row[0], (row[-2], set()))
            if row[-2] >= date:
                newest[row[0]] = (row[-2], {row[1]} | (diffs if row[-2] == date else set()))
    return added
