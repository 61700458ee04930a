"""Sequential reference fold of the action ledger, one event at a time in (ts, event_id) order.

Used only by tests as a brute-force statement of the workflow rules.
"""

from __future__ import annotations

import pandas as pd


def fold(events: pd.DataFrame, grants: pd.DataFrame):
    g = set(zip(grants["role"], grants["operation"]))
    ev = events.drop_duplicates("event_id").sort_values(["ts", "event_id"])
    actions: dict = {}
    holder: dict = {}
    audit, rejected = [], []
    for e in ev.itertuples(index=False):
        t = e.event_type
        if (e.role, t) not in g:
            rejected.append((e.event_id, "forbidden_role"))
            continue
        key = e.idempotency_key if isinstance(e.idempotency_key, str) else None
        if t == "decide":
            ok = e.decision in ("approved", "rejected") and isinstance(e.reason, str) and 3 <= len(e.reason) <= 500
        else:
            ok = key is not None and 8 <= len(key) <= 160
        if not ok:
            rejected.append((e.event_id, "invalid_fields"))
            continue
        a = actions.get(e.action_id)
        if t == "request":
            if a is not None:
                continue
            if key in holder:
                rejected.append((e.event_id, "duplicate_key"))
                continue
            holder[key] = e.action_id
            actions[e.action_id] = dict(action_id=e.action_id, payment_id=e.payment_id, status="pending",
                                        idempotency_key=key, requested_by=e.actor, created_at=e.ts,
                                        reviewer=None, reviewer_decision=None, review_reason=None,
                                        reviewed_at=None, executed_at=None)
            audit.append((e.event_id, "retry.requested"))
        elif a is None:
            rejected.append((e.event_id, "unknown_action"))
        elif t == "decide":
            if a["status"] == "executed":
                rejected.append((e.event_id, "executed_locked"))
                continue
            a.update(status=e.decision, reviewer=e.actor, reviewer_decision=e.decision,
                     review_reason=e.reason, reviewed_at=e.ts)
            audit.append((e.event_id, "retry.reviewed"))
        else:
            if a["status"] == "executed":
                continue
            if a["status"] != "approved":
                rejected.append((e.event_id, "not_approved"))
            elif key != a["idempotency_key"]:
                rejected.append((e.event_id, "key_mismatch"))
            else:
                a.update(status="executed", executed_at=e.ts)
                audit.append((e.event_id, "retry.executed"))
    return actions, audit, rejected
