"""Plain-Python reference implementations used to check the Spark plans:
change feeds applied one change at a time in change_seq order."""

from __future__ import annotations

from decimal import Decimal

from retailstar.schemas import RAW_TABLES


def valid_image(table: str, row: dict) -> bool:
    t = RAW_TABLES[table]
    for c in t.not_null:
        if row.get(c) is None:
            return False
    for c, n in t.max_length.items():
        if row.get(c) is not None and len(row[c]) > n:
            return False
    for c in t.money_columns:
        v = row.get(c)
        if v is not None and abs(Decimal(v)) >= Decimal("100000000"):
            return False
    return True


def apply_feed(table: str, base: list[dict], feed: list[dict], written: set | None = None) -> dict:
    """Final rows by id after applying the feed sequentially. ``written``
    collects the ids whose row a change added or replaced (and that a later
    delete did not remove)."""
    cols = RAW_TABLES[table].column_names
    written = set() if written is None else written
    state = {r["id"]: {c: r[c] for c in cols} for r in base}
    seen = {}
    for r in feed:
        seen.setdefault((r["change_seq"], r["id"], r["stream_action"]), r)
    changes: dict[tuple, list[dict]] = {}
    for r in seen.values():
        changes.setdefault((r["id"], r["change_seq"]), []).append(r)
    for (rid, _seq), rows in sorted(changes.items(), key=lambda kv: (kv[0][1], kv[0][0])):
        ins = [r for r in rows if r["stream_action"] == "INSERT"]
        dels = [r for r in rows if r["stream_action"] == "DELETE"]
        upd = any(r["is_update"] for r in rows)
        if not all(valid_image(table, r) for r in rows):
            continue
        if ins and (upd or dels):
            state[rid] = {c: ins[0][c] for c in cols}
            written.add(rid)
        elif ins:
            if rid not in state:
                state[rid] = {c: ins[0][c] for c in cols}
                written.add(rid)
        elif dels and not upd:
            state.pop(rid, None)
            written.discard(rid)
    return state


def net_feed(table: str, feed: list[dict]) -> list[tuple]:
    cols = RAW_TABLES[table].column_names
    seen = {}
    for r in feed:
        seen.setdefault((r["change_seq"], r["id"], r["stream_action"]), r)
    by_id: dict = {}
    for r in seen.values():
        by_id.setdefault(r["id"], []).append(r)
    out = []
    for rid, rows in by_id.items():
        first_seq = min(r["change_seq"] for r in rows)
        last_seq = max(r["change_seq"] for r in rows)
        old = next((r for r in rows if r["change_seq"] == first_seq and r["stream_action"] == "DELETE"), None)
        new = next((r for r in rows if r["change_seq"] == last_seq and r["stream_action"] == "INSERT"), None)
        oi = tuple(old[c] for c in cols) if old else None
        ni = tuple(new[c] for c in cols) if new else None
        if oi is not None and ni is not None:
            if oi != ni:
                out.append(oi + ("DELETE", True, last_seq))
                out.append(ni + ("INSERT", True, last_seq))
        elif oi is not None:
            out.append(oi + ("DELETE", False, last_seq))
        elif ni is not None:
            out.append(ni + ("INSERT", False, last_seq))
    return out
