"""Slots of questions: years, yield tenors and other numbers, which the SQL of a similar example can be given."""

from __future__ import annotations

import re

NUMERALS = ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve"]
SLOT = re.compile(rf"(?<![\w.])(\d+|{'|'.join(NUMERALS)})(?:\s*-\s*(year|month)s?\b|(?!\w|\.\d))", re.IGNORECASE)

DATE = re.compile(r"\b(\d{4})(?=-\d\d?-\d\d?\b)")
TENOR = re.compile(r"\bdgs\d+(?:mo)?\b", re.IGNORECASE)
#: A row limit, or the months by which a date is shifted; the shifted date may hold calls of its own.
COUNT = re.compile(r"(\bLIMIT\s+|\badd_months\s*\((?:[^()]|\((?:[^()]|\([^()]*\))*\))*,\s*-?\s*|\bINTERVAL\s+'?)(\d+)\b(?!'?\s+(?:YEAR|DAY))",
                   re.IGNORECASE)


def slots(question: str) -> list[tuple[str, str]]:
    """The question's slots in order: ``("year", "2019")``, ``("tenor", "dgs10")`` or ``("number", "5")``."""
    found = []
    for number, unit in SLOT.findall(question):
        value = NUMERALS.index(number.lower()) + 1 if number.lower() in NUMERALS else int(number)
        if unit:
            found.append(("tenor", f"dgs{value}" + ("mo" if unit.lower() == "month" else "")))
        else:
            found.append(("year" if 1900 <= value <= 2099 else "number", str(value)))
    return found


def adapt(sql: str, example: str, asked: str) -> str | None:
    """The SQL that answers ``example``, with the slots of ``asked``; None if the two questions' slots do not match."""
    old, new = slots(example), slots(asked)
    if [kind for kind, _ in old] != [kind for kind, _ in new]:
        return None
    change = {}
    for slot, (_, value) in zip(old, new):
        change.setdefault(slot, value)
    sql = DATE.sub(lambda m: change.get(("year", m[1]), m[1]), sql)
    sql = TENOR.sub(lambda m: change.get(("tenor", m[0].lower()), m[0]), sql)
    return COUNT.sub(lambda m: m[1] + change.get(("number", str(int(m[2]))), m[2]), sql)
