"""Row-by-row reference implementations of the order-dependent operators, in pure Python."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)


def has_value(row):
    return row.get("value") is not None and math.isfinite(row["value"])


def is_usable(row):
    return has_value(row) and row.get("sample_time") is not None


def get_forecast_targets(messages):
    """Return the messages eligible for forecasting, in arrival order."""
    targets = [
        row for row in messages if row["determinand"] == "BOD ATU" and is_usable(row)
    ]
    return sorted(targets, key=lambda row: row["msg_no"])


class OnlineModel:
    """Online linear regression model that tracks its running statistics as exact fractions."""

    def __init__(self):
        self.steps = 0
        self.total = Fraction(0)
        self.squares = Fraction(0)
        self.weight = self.intercept = 0.0

    def learn(self, time, label):
        """Run one SGD step and return the predictions before and after the update."""
        seconds = Fraction((time - EPOCH) // timedelta(microseconds=1), 10**6)
        self.steps += 1
        self.total += seconds
        self.squares += seconds**2
        self.mean = self.total / self.steps
        sum_sq_dev = self.squares - self.total * self.mean
        self.deviation = (
            max(math.sqrt(sum_sq_dev / (self.steps - 1)), 1e-6)
            if self.steps > 1
            else 1.0
        )
        self.x = float(seconds - self.mean) / self.deviation
        learning_rate = 0.01 / self.steps**0.25
        prediction = self.weight * self.x + self.intercept
        self.weight = (
            self.weight * (1 - 0.0001 * learning_rate)
            - learning_rate * (prediction - label) * self.x
        )
        self.intercept -= learning_rate * (prediction - label)
        return prediction, self.weight * self.x + self.intercept


def online_forecasts(messages, model=None):
    """Return the target messages with ``prev_value`` and a shared model's ``predicted_value``."""
    model = model or OnlineModel()
    latest_row = None
    forecasts = []
    for row in get_forecast_targets(messages):
        prev_value = latest_row["value"] if latest_row else 0.0
        _, predicted = model.learn(row["sample_time"], prev_value)
        forecast = {"predicted_value": predicted, "predicted_model": "online_sgd"}
        forecasts.append({**row, "prev_value": prev_value, **forecast})
        if not latest_row or row["sample_time"] >= latest_row["sample_time"]:
            latest_row = row
    return forecasts


def station_forecasts(messages):
    models = defaultdict(OnlineModel)
    for row in get_forecast_targets(messages):
        if row["sampling_point"] is not None:
            model = models[row["sampling_point"]]
            forecast_value, fitted_value = model.learn(row["sample_time"], row["value"])
            yield {
                "msg_no": row["msg_no"],
                "sampling_point": row["sampling_point"],
                "step": model.steps,
                "forecast_value": forecast_value,
                "fitted_value": fitted_value,
            }


def merged(existing_rows, writes, columns, on_conflict="fill"):
    """Upsert the writes one at a time in ``write_no`` order and return the resulting rows."""
    table = {
        row["id"]: {name: row.get(name) for name in columns} for row in existing_rows
    }
    for write in sorted(writes, key=lambda row: row["write_no"]):
        row = {name: write.get(name) for name in columns}
        if row["id"] is None:
            continue
        if row["id"] not in table:
            table[row["id"]] = row
        elif on_conflict != "ignore":
            for name, value in row.items():
                if name != "inserted_at" and (
                    value is not None or on_conflict == "replace"
                ):
                    table[row["id"]][name] = value
    return list(table.values())


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def _reject_constant(constant):
    raise ValueError(f"{constant} is not JSON")


_STRICT_DECODER = json.JSONDecoder(
    parse_float=RawJsonNumber, parse_int=RawJsonNumber, parse_constant=_reject_constant
)


def refusal(payload):
    """Return the payload's rejection reason, or None if it is a valid JSON object."""
    if not (payload or "").strip(" \t\r\n"):
        return "empty"
    try:
        return (
            None if isinstance(_STRICT_DECODER.decode(payload), dict) else "not_object"
        )
    except ValueError:
        return "malformed"


def _members(payload):
    """Map each key of a JSON object to (parsed value, raw text), keeping its last occurrence."""
    parts, end = [], 0
    while match := re.compile(r"\s*[{,:]\s*+(?!\})").match(payload, end):
        value, end = _STRICT_DECODER.raw_decode(payload, match.end())
        parts.append((value, payload[match.end() : end]))
    return {key: value for (key, _), value in zip(parts[::2], parts[1::2])}


def _parse_timestamp(text):
    time_pattern = r"[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?"
    if re.fullmatch(rf"\d{{4}}-\d\d?-\d\d?({time_pattern})?|\d{{8}}T\d{{6}}", text):
        try:
            time = datetime.fromisoformat(re.sub(r"-(\d)(?!\d)", r"-0\1", text))
        except ValueError:
            return None
        return (
            time.astimezone(timezone.utc)
            if time.tzinfo
            else time.replace(tzinfo=timezone.utc)
        )


def _parse_field(name, value, raw_text):
    number = float(value) if isinstance(value, RawJsonNumber) else math.inf
    if name in ("value", "latitude", "longitude"):
        return number if math.isfinite(number) else None
    if name in ("easting", "northing"):
        return (
            int(number) if -(2**31) <= number < 2**31 and number.is_integer() else None
        )
    if name == "sample_time":
        return _parse_timestamp(value) if type(value) is str else None
    if name == "raw_data":
        return raw_text if isinstance(value, dict) else None
    return value if type(value) is str else raw_text


def decoded(message, field_names):
    """Decode an enriched JSON message into its fields and any validation errors."""
    reason = refusal(message["payload"])
    fields = dict.fromkeys(field_names)
    bad_fields = []
    for name, (value, raw_text) in sorted(
        {}.items() if reason else _members(message["payload"]).items()
    ):
        if name in field_names and value is not None:
            fields[name] = _parse_field(name, value, raw_text)
            bad_fields += [name] if fields[name] is None else []
    reason = reason or ("bad_field" if bad_fields else None)
    errors = {
        "reason": reason,
        "bad_fields": bad_fields,
        "payload": reason and message["payload"],
    }
    return {
        "msg_no": message["msg_no"],
        "received_at": message["received_at"],
        **fields,
        **errors,
    }


def watermarked_hours(batches, delay):
    """Aggregate batches of decoded messages into hourly windows, applying a watermark."""
    values_by_window = defaultdict(list)
    event_times = []
    for batch in batches:
        watermark = max(event_times) - delay if event_times else None
        for row in batch:
            event_time = row["sample_time"]
            if (
                row["determinand"] is None
                or not is_usable(row)
                or event_time > row["received_at"] + HOUR
            ):
                continue
            event_times.append(event_time)
            window_start = event_time.replace(minute=0, second=0, microsecond=0)
            if watermark is None or window_start + HOUR > watermark:
                values_by_window[row["determinand"], window_start].append(row["value"])
    return [
        {
            "determinand": determinand,
            "window_start": window_start,
            "reading_count": len(values),
            "avg_value": sum(values) / len(values),
            "min_value": min(values),
            "max_value": max(values),
        }
        for (determinand, window_start), values in values_by_window.items()
    ]


def legacy_forecasts(
    existing_rows, messages, min_train_rows, max_train_rows, train_when_ready
):
    """Yield the legacy monitor's state at each forecast, omitting random forest predictions."""
    table = {
        row["id"]: row
        for row in existing_rows
        if row["determinand"] == "BOD ATU" and is_usable(row)
    }
    model, month = OnlineModel(), None
    training_state = {
        "model_version": 0,
        "train_rows": None,
        "train_from": None,
        "train_mean": None,
    }

    def sort_by_time(rows):
        return sorted(rows, key=lambda row: (row["sample_time"], row["id"]))

    def train():
        rows = sort_by_time(table.values())[-max_train_rows:]
        if len(rows) >= min_train_rows:
            training_state["model_version"] += 1
            training_state["train_rows"], training_state["train_from"] = (
                len(rows),
                rows[0]["sample_time"],
            )
            training_state["train_mean"] = sum(row["value"] for row in rows) / len(rows)

    for row in sorted(messages, key=lambda row: row["msg_no"]):
        if month is None or f"{row['received_at']:%Y-%m}" > month:
            month = f"{row['received_at']:%Y-%m}"
            train()
        if row["id"] is None:
            continue
        is_timestamped_target = (
            row["determinand"] == "BOD ATU" and row["sample_time"] is not None
        )
        if is_timestamped_target:
            group_col = "sampling_point" if row["sampling_point"] else "region"
            group_rows = (
                r
                for r in table.values()
                if row[group_col] and r[group_col] == row[group_col]
            )
            prior_rows = sort_by_time(
                r for r in group_rows if r["sample_time"] < row["sample_time"]
            )
            prev_value = prior_rows[-1]["value"] if prior_rows else 0.0
            is_online = not training_state["model_version"]
            yield {
                "msg_no": row["msg_no"],
                "prev_value": prev_value,
                **training_state,
                "predicted_model": "online_sgd" if is_online else "random_forest",
                "predicted_value": (
                    model.learn(row["sample_time"], prev_value)[1]
                    if is_online
                    else None
                ),
            }
        table.pop(row["id"], None)
        if is_timestamped_target and has_value(row):
            table[row["id"]] = row
        if (
            train_when_ready
            and not training_state["model_version"]
            and len(table) >= min_train_rows
        ):
            train()


def only(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def rmse(rows, prediction_col):
    return math.sqrt(
        sum((row[prediction_col] - row["value"]) ** 2 for row in rows) / len(rows)
    )
