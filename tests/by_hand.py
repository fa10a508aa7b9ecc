"""Unoptimised Python reference implementations for results that have no SQL reference query."""

import csv
import io
import statistics
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np

from ledgerloom.functions.parsing import MISSING_TOKENS
from ledgerloom.ledger.schema import ANONYMOUS, LEDGER_COLUMNS, RAW_COLUMNS


def parse_header_and_records(content):
    buffer = io.StringIO(
        (content or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline=""
    )
    header, *records = [record for record in csv.reader(buffer) if record] or [[]]
    return header, records


def uploaded_records(uploads, stage):
    rows = []
    for upload in sorted(
        (upload for upload in uploads if upload["stage"] == stage),
        key=lambda upload: upload["file_id"],
    ):
        header, records = parse_header_and_records(upload["content"])
        for record_no, record in enumerate(records, 1):
            fields = {
                name: text
                for name, text in zip(header, record, strict=False)
                if text not in MISSING_TOKENS
            }
            if len(record) <= len(header):
                record_key = {"file_id": upload["file_id"], "record_no": record_no}
                rows.append(
                    record_key | {name: fields.get(name) for name in RAW_COLUMNS}
                )
    return rows


def upload_register(uploads):
    seen, register = set(), []
    for upload in sorted(uploads, key=lambda upload: upload["file_id"]):
        header, records = parse_header_and_records(upload["content"])
        dedup_key = upload["file_name"], upload["content"]
        checks = {
            "repeat": dedup_key in seen,
            "empty": not records,
            "bad_header": set(LEDGER_COLUMNS) - set(header),
        }
        status = next((name for name, applies in checks.items() if applies), "loaded")
        seen.add(dedup_key)
        validity_counts = Counter(
            len(record) <= len(header) for record in records if status == "loaded"
        )
        register.append(
            {
                "file_id": upload["file_id"],
                "file_name": upload["file_name"],
                "status": status,
                "loaded_records": validity_counts[True],
                "rejected_records": validity_counts[False],
            }
        )
    return register


def spelling_clusters(regions):
    def is_within_one_edit(left, right):
        shorter, longer = sorted((left.strip().lower(), right.strip().lower()), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer, strict=True)) <= 1
        return any(
            longer[:index] + longer[index + 1 :] == shorter
            for index in range(len(longer))
        )

    counts = Counter(
        region
        for region in regions
        if region is not None and region not in MISSING_TOKENS
    )
    clusters = []
    for spelling in counts:
        matches = [
            cluster
            for cluster in clusters
            if any(is_within_one_edit(spelling, other) for other in cluster)
        ]
        clusters = [cluster for cluster in clusters if cluster not in matches] + [
            {spelling}.union(*matches)
        ]
    return [
        {
            "region": spelling,
            "row_count": counts[spelling],
            "standard_region": min(cluster, key=lambda name: (-counts[name], name)),
            "cluster_size": len(cluster),
        }
        for cluster in clusters
        for spelling in cluster
    ]


def trimmed_variance(ledger):
    variances_by_region = defaultdict(list)
    for row in ledger:
        if (
            row["region"] is not None
            and row["budget_amount"]
            and row["actual_amount"] is not None
        ):
            variances_by_region[row["region"]].append(
                float(row["actual_amount"] / row["budget_amount"] - 1)
            )
    for region, values in variances_by_region.items():
        retained, rounds = values, 0
        while len(retained) > 1:
            mean, stddev = statistics.mean(retained), statistics.stdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= 3 * stddev]
            if len(inliers) == len(retained):
                break
            retained, rounds = inliers, rounds + 1
        yield {
            "region": region,
            "kept_rows": len(retained),
            "removed_rows": len(values) - len(retained),
            "rounds": rounds,
            "mean_pct": statistics.mean(retained),
            "stddev_pct": statistics.stdev(retained) if len(retained) > 1 else None,
        }


def customer_values(ledger):
    def get_state(row):
        return row["segment"], row["region"], row["product_category"]

    rows = [row for row in ledger if row["customer_id"] != ANONYMOUS]
    rows.sort(key=lambda row: (row["customer_id"], row["date"], row["line_no"]))
    counts = Counter(map(get_state, rows))
    state_index = {state: index for index, state in enumerate(counts)}
    profits = defaultdict(list)
    transitions = np.zeros((len(state_index), len(state_index)))
    for row, next_row in pairwise([*rows, {"customer_id": None}]):
        if None not in (row["revenue"], row["cost"]):
            profits[get_state(row)].append(row["revenue"] - row["cost"])
        if row["customer_id"] == next_row["customer_id"] and row["churn_flag"] != 1:
            transitions[
                state_index[get_state(row)], state_index[get_state(next_row)]
            ] += (1 / counts[get_state(row)])
    means = [float(statistics.mean(profits[state] or [0])) for state in state_index]
    values = np.linalg.solve(np.eye(len(state_index)) - 0.9 * transitions, means)
    names = (
        "segment",
        "region",
        "product_category",
        "transactions",
        "mean_profit",
        "continue_rate",
        "expected_profit",
    )
    return [
        dict(
            zip(
                names,
                (
                    *state,
                    counts[state],
                    means[index],
                    transitions[index].sum(),
                    values[index],
                ),
                strict=True,
            )
        )
        for state, index in state_index.items()
    ]


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    negatives = np.sort(scores[~labels])
    rank_sums = np.searchsorted(negatives, scores[labels], "left") + np.searchsorted(
        negatives, scores[labels], "right"
    )
    return rank_sums.mean() / 2 / len(negatives)
