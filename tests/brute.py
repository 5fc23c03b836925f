"""Small pure-Python versions of the patient jobs, used to check the Spark plans."""

import pyarrow.parquet as pq

from pyspark.sql import Window
from pyspark.sql import functions as F

KEY_ORDER = ("batch_id", "changed_at", "change_id")


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def base(data_dir):
    out = {}
    for r in rows(data_dir, "patients"):
        out[r["PatientID"]] = (r["Name"], r["City"])
    return out


def feed(data_dir):
    seen, out = set(), []
    for r in rows(data_dir, "patient_feed"):
        t = tuple(sorted(r.items()))
        if t in seen:
            continue
        seen.add(t)
        r = dict(r)
        r["op"] = r["op"].upper()
        out.append(r)
    return out


def final_state(data_dir):
    state = {k: (v[0], v[1], None) for k, v in base(data_dir).items()}
    best = {}
    for r in feed(data_dir):
        k = r["PatientID"]
        stamp = (r["changed_at"], r["change_id"])
        if k not in best or stamp > best[k][0]:
            best[k] = (stamp, r)
    for k, (stamp, r) in best.items():
        if r["op"] == "DELETE":
            state.pop(k, None)
        else:
            state[k] = (r["Name"], r["City"], r["changed_at"])
    return state


def scd2(data_dir, start, last_batch=None):
    changes = sorted((r for r in feed(data_dir) if last_batch is None or r["batch_id"] <= last_batch),
                     key=lambda r: tuple(r[c] for c in KEY_ORDER))
    rows_out = []
    open_rows, last_vf, deleted = {}, {}, {}
    for k, (name, city) in base(data_dir).items():
        open_rows[k] = [k, name, city, start, None]
        last_vf[k] = start
    for r in changes:
        k, ts = r["PatientID"], r["changed_at"]
        if k in last_vf and not ts > last_vf[k] or k in deleted and ts < deleted[k]:
            continue
        cur = open_rows.get(k)
        if r["op"] == "DELETE":
            if cur is not None:
                cur[4] = ts
                rows_out.append(cur)
                del open_rows[k]
                deleted[k] = ts
            continue
        if cur is not None:
            if (cur[1], cur[2]) == (r["Name"], r["City"]):
                continue
            cur[4] = ts
            rows_out.append(cur)
        open_rows[k] = [k, r["Name"], r["City"], ts, None]
        last_vf[k] = ts
    rows_out.extend(open_rows.values())
    return [tuple(x) for x in rows_out]


def plain_scan(df, key, order, payload, n_back, sums):
    """The same columns by one window per key."""
    w = Window.partitionBy(key).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    cols = {"_pos": F.row_number().over(w)}
    packed = F.struct(*[F.col(c) for c in payload])
    for j in range(1, n_back + 1):
        cols[f"_prev{j}"] = F.lag(packed, j).over(w)
    for c in sums:
        cols[f"_run_sum_{c}"] = F.sum(c).over(run)
        cols[f"_run_cnt_{c}"] = F.count(c).over(run)
    return df.withColumns(cols)
