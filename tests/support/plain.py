"""Pure-Python value parsing and row helpers for the reference model."""

import re
from collections import defaultdict
from datetime import datetime
from urllib.parse import urljoin

from bidloom.schema import AMOUNT_FIELDS, FIELDS, HEADERS

ID_PATTERN = re.compile(r"\d{4}_[A-Z0-9]+_\d+_\d+")


class Row(dict):
    """A dict with attribute access. Calling it returns a copy with the given fields added or replaced."""

    __getattr__ = dict.__getitem__

    def __call__(self, **values):
        return Row(self, **values)

    def pick(self, columns):
        return tuple(self[column] for column in columns.split())


def strip(text):
    return (text or "").strip()


def normalise_whitespace(text):
    return " ".join((text or "").split())


def clean(text):
    return normalise_whitespace(text).rstrip(":").rstrip()


def digits_and_dots(text):
    return "".join(char for char in text if char.isdecimal() or char == ".")


def first_number(text):
    return "".join(re.findall(r"[0-9][0-9,]*(?:\.[0-9]+)?", text)[:1]).replace(",", "")


def extract_last_id(text):
    return "".join(ID_PATTERN.findall(text or "")[-1:])


def resolve_url(base_url, href):
    """Resolve a link like ``urljoin``, but preserve an empty fragment as specified by RFC 3986."""
    link, separator, fragment = href.partition("#")
    return urljoin(base_url, link) + separator + fragment


def stamp(timestamp):
    return f"{timestamp:%Y-%m-%d %H:%M} UTC"


def parse_portal_time(text):
    match = re.match(
        r"[0-9]{2}-[a-z]{3}-[0-9]{4} [0-9]{2}:[0-9]{2} [ap]m",
        strip(text),
        re.IGNORECASE,
    )
    try:
        return match and datetime.strptime(match[0], "%d-%b-%Y %I:%M %p")
    except ValueError:
        return None


def make_record(**values):
    return Row(dict.fromkeys(FIELDS, ""), **values)


def sort_by(rows, key_columns):
    return sorted(rows, key=lambda row: row.pick(key_columns))


def group_by(rows, key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[row.pick(key_columns)].append(row)
    return groups


def index_by(rows, key_columns):
    """Map each key to the last row with that key."""
    return {row.pick(key_columns): row for row in rows}


def deduplicate_by(rows, key_columns):
    return [group[0] for group in group_by(rows, key_columns).values()]


def get_repaired_fields(record):
    """Return the repaired values for a stored record, with the changed field names under ``repaired``."""
    repairable_fields = [
        name for name in FIELDS[4:] if name.endswith(("_days", "_date"))
    ]
    captions = {HEADERS[name].encode().lower(): name for name in repairable_fields}
    changes = {}

    def split_at_caption(value):
        matches = sorted(
            (value.lower().find(caption), caption)
            for caption in captions
            if caption in value.lower()
        )
        offset, caption = matches[0] if matches else (len(value), b"")
        return (
            re.sub(r"^[\s:]+|[\s:]+$", "", value[:offset].decode()),
            captions.get(caption),
            value[offset + len(caption) :],
        )

    for name in repairable_fields:
        field_value, embedded_field, remainder = split_at_caption(record[name].encode())
        if embedded_field:
            changes[name] = field_value
            if not strip(record[embedded_field]):
                changes.setdefault(embedded_field, split_at_caption(remainder)[0])
    for name in AMOUNT_FIELDS:
        if re.fullmatch(r"(\.[0-9]+){1,2}", strip(record[name])):
            changes[name] = strip(record[name])[1:]
    return changes | {
        "repaired": ",".join(
            name for name in FIELDS if changes.get(name, record[name]) != record[name]
        )
    }
