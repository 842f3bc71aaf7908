"""Plain-Python statements of the parsing and widening rules, row by row.

Slow and single-machine on purpose: they are the yardstick the Spark jobs
are measured against on small tables.
"""

from __future__ import annotations

import json

from tiffin.menu import DEFAULT_MENU

INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)
FIELDS = ["order_id", "table_id", "customer_per_order", "payment_mode", "items", "amount", "timestamp"]


def _reject_constant(name):
    raise ValueError(name)


def _int(value, bounds):
    if type(value) is int and bounds[0] <= value <= bounds[1]:
        return value
    return None


def _string(value):
    if isinstance(value, str):
        return value
    if type(value) is int:
        return str(value)
    return None


def _items(value):
    if not isinstance(value, list):
        return None
    out = []
    for e in value:
        if e is None:
            out.append(None)
        elif isinstance(e, dict):
            out.append((_string(e.get("name")), _int(e.get("quantity"), INT32), _int(e.get("price"), INT32)))
        else:
            return None
    return tuple(out)


def parse(value: bytes | None) -> tuple:
    """The seven order fields of a message body; all None unless the body is
    exactly one complete JSON object."""
    empty = (None,) * 7
    if value is None:
        return empty
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return empty
    if not isinstance(obj, dict):
        return empty
    return (
        _int(obj.get("order_id"), INT32),
        _string(obj.get("table_id")),
        _int(obj.get("customer_per_order"), INT32),
        _string(obj.get("payment_mode")),
        _items(obj.get("items")),
        _int(obj.get("amount"), INT32),
        _int(obj.get("timestamp"), INT64),
    )


def item_quantity(items, name: str) -> int:
    """An item's quantity total under the wide table's rules."""
    total = 0
    for e in items or ():
        if e is None or e[0] != name:
            continue
        if e[1] is None:
            return 0
        total += e[1]
    return total


def _civil_from_days(days: int) -> tuple[int, int, int]:
    z = days + 719468
    era = z // 146097
    doe = z - era * 146097
    yoe = (doe - doe // 1460 + doe // 36524 - doe // 146096) // 365
    y = yoe + era * 400
    doy = doe - (365 * yoe + yoe // 4 - yoe // 100)
    mp = (5 * doy + 2) // 153
    d = doy - (153 * mp + 2) // 5 + 1
    m = mp + 3 if mp < 10 else mp - 9
    return (y + 1 if m <= 2 else y), m, d


def format_seconds(seconds: int | None, offset_seconds: int = 0) -> str | None:
    """yyyy-MM-dd HH:mm:ss for epoch seconds at a fixed UTC offset."""
    if seconds is None:
        return None
    local = seconds + offset_seconds
    days, rest = divmod(local, 86400)
    y, m, d = _civil_from_days(days)
    year = f"+{y}" if y > 9999 else f"{y:04d}"
    return f"{year}-{m:02d}-{d:02d} {rest // 3600:02d}:{rest % 3600 // 60:02d}:{rest % 60:02d}"


def wide_row(order: tuple) -> tuple:
    """The 26 wide columns of a parsed order, in order."""
    order_id, table_id, party, payment, items, amount, timestamp = order
    cols = [order_id, table_id, party, payment]
    for item in DEFAULT_MENU:
        cols += [item_quantity(items, item.name), item.price]
    return tuple(cols + [amount, format_seconds(timestamp)])


def drop_reason(value: bytes | None) -> str | None:
    """Why rule valid_json_parse drops a record, or None when it is kept."""
    if parse(value)[0] is not None:
        return None
    if value is None:
        return "null_value"
    if len(value) == 0:
        return "empty_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(obj, dict):
        return "not_object"
    if "order_id" not in obj:
        return "order_id_missing"
    oid = obj["order_id"]
    if oid is None:
        return "order_id_null"
    if isinstance(oid, str):
        return "order_id_quoted"
    if isinstance(oid, float):
        return "order_id_not_whole"
    if type(oid) is int:
        return "order_id_out_of_range"
    return "order_id_wrong_type"
