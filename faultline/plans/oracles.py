"""DuckDB statements stating what some queries return, over the input tables registered as views.

The statements live as ``.sql`` files in ``sql/``; a file may include a shared
fragment with ``{{name}}``. Placeholders set the window (``{W1}`` = W - 1),
the stacked windows (``{M1}`` = M - 1), extra ticks past the last data tick
(``{EXTRA}``) and the tick of each log (arrival or record time).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_ARRIVAL = "epoch_ms(arrived_at) // 60000"


def _record(position: int) -> str:
    piece = f"string_split(value, chr(1))[{position}]"
    return f"CASE WHEN regexp_full_match({piece}, '-?[0-9]+') THEN TRY_CAST({piece} AS BIGINT) // 60000 END"


def _read(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _read(m.group(1)), text)


def statement(name: str, window: int = 60, count_windows: int = 60, time: str = "arrival", extra: int = 0) -> str:
    """The statement in ``sql/<name>.sql`` with its includes and parameters filled in."""
    text = _read(name)
    ticks = {
        "{PUB_TICK}": _ARRIVAL if time == "arrival" else _record(33),
        "{REL_TICK}": _ARRIVAL if time == "arrival" else _record(13),
        "{W1}": str(window - 1),
        "{M1}": str(count_windows - 1),
        "{EXTRA}": str(extra),
    }
    for key, value in ticks.items():
        text = text.replace(key, value)
    return text
