"""Brute-force reference implementations of the data package jobs, using the standard csv and json modules."""

import csv
import io
import json
from functools import cache
from types import SimpleNamespace

from tests.brute_force.basics import first, normalize_text, group_by
from tests.brute_force.licensing import get_family_and_degree, parse_license_key
from tests.brute_force.metadata import validate_files

REQUESTED = ["data/laws.csv", "data/sci_repos.csv", "data/law_repos.csv"]


def normal(name):
    return name.lower().replace("-", "_")


def to_json_object(keys, values):
    return json.dumps(
        dict(zip(keys, values)), ensure_ascii=False, separators=(",", ":")
    )


@cache
def get_declared_fields(data):
    fields = {}
    for file in data.package_files:
        try:
            resources = (
                json.loads(file.file_text)["resources"]
                if file.file_path == "datapackage.json"
                else []
            )
        except (TypeError, ValueError):
            continue
        for resource in resources:
            if resource["path"] is not None:
                fields.setdefault(
                    (file.package_name, resource["path"]),
                    resource.get("schema", {}).get("fields", []),
                )
    return fields


@cache
def parse_csv_resources(data):
    resources = []
    for file in sorted(data.package_files, key=lambda file: file.file_id):
        key = file.package_name, file.file_path
        if key in get_declared_fields(data):
            master_columns = [
                normal(field["name"])
                for field in get_declared_fields(data)[key]
                if "role" in field
            ]
            info_columns = [
                normal(field["name"])
                for field in get_declared_fields(data)[key]
                if "role" not in field
            ]
            records = [
                cells or [""] for cells in parse_csv_leniently(file.file_text or "")
            ]
            header = [*map(normal, first(records) or []), *[None] * len(master_columns)]
            mismatch = first(
                (position, name, cell)
                for position, (name, cell) in enumerate(zip(master_columns, header), 1)
                if name != cell
            )
            status = "empty" if not records else "mismatch" if mismatch else "ok"
            schema = {
                "masters": master_columns,
                "others": info_columns,
                "width": len(master_columns + info_columns),
            }
            resources.append(
                SimpleNamespace(
                    id=file.file_id,
                    key=key,
                    records=records,
                    status=status,
                    bad=mismatch,
                    **schema,
                )
            )
    return resources


def parse_csv_leniently(text):
    """Parse CSV text, masking lone carriage returns because csv.reader treats them as record terminators."""
    masked = text.replace("\r", "\ue000").replace("\ue000\n", "\r\n")
    return [
        [cell.replace("\ue000", "\r") for cell in cells]
        for cells in csv.reader(io.StringIO(masked, newline=""))
    ]


def classify_records(data):
    for resource in parse_csv_resources(data):
        for row_number, cells in enumerate(resource.records, 1):
            kind_by_width = "data" if len(cells) == resource.width else "ragged"
            yield resource, row_number, (
                "header"
                if row_number == 1
                else "blank" if cells == [""] else kind_by_width
            ), cells


def get_valid_records(data, paths=None):
    for resource, row_number, kind, cells in classify_records(data):
        if (
            kind == "data"
            and resource.status == "ok"
            and (not paths or resource.key[1] in paths)
        ):
            yield resource, row_number, cells[: len(resource.masters)], cells[
                len(resource.masters) :
            ]


def header_check(data):
    return [
        (*r.key, r.status, *(r.bad if r.status == "mismatch" else [None] * 3))
        for r in parse_csv_resources(data)
    ]


def package_scan(data):
    return [
        (*resource.key, row_number, kind, cells)
        for resource, row_number, kind, cells in classify_records(data)
    ]


def drop_blank_rows(data):
    return [
        (*resource.key, row_number, cells)
        for resource, row_number, _, cells in classify_records(data)
        if row_number > 1 and cells != [""]
    ]


def master_info_split(data):
    for resource, row_number, master_values, info_values in get_valid_records(data):
        yield *resource.key, row_number, to_json_object(
            resource.masters, master_values
        ), to_json_object(resource.others, info_values)


def package_load(data):
    return [
        (*r.key, row_number, master_values, r.others, info_values)
        for r, row_number, master_values, info_values in get_valid_records(
            data, REQUESTED
        )
    ]


def union_resources(data):
    for resource, row_number, master_values, info_values in get_valid_records(
        data, REQUESTED[1:]
    ):
        yield resource.id, *resource.key, row_number, *(master_values + [""] * 4)[
            :4
        ], to_json_object(resource.others, info_values)


def repository_load(data):
    seen = set()
    for file_id, _, _, row_number, label, name, ref_id, url, info in union_resources(
        data
    ):
        unique_keys = {("label", label), ("name", name), ("url", url)}
        if len(label) > 32 or len(ref_id) > 16 or len(url) > 255:
            status = "too_long"
        else:
            status = "duplicate" if unique_keys & seen else "loaded"
            seen |= unique_keys
        info_fields = json.loads(info)
        yield file_id, row_number, label, name, ref_id, url, info_fields.get(
            "country"
        ), info_fields.get("url_dft_license"), status


def repository_default_licenses(data):
    for record, (*_, status) in zip(union_resources(data), repository_load(data)):
        info_fields = json.loads(record[-1])
        repo_key = parse_license_key(
            info_fields.get("dft_license")
        ) or parse_license_key(info_fields.get("url_dft_license"))
        berne_key = (
            "berne/1971"
            if normalize_text(info_fields.get("berneconv")) == "yes"
            else None
        )
        origin = "repository" if repo_key else "berne" if berne_key else "unknown"
        key = repo_key or berne_key
        if status == "loaded":
            info = sorted(f"{name}={value}" for name, value in info_fields.items())
            yield record[4], (
                "sci" if "sci" in record[2] else "law"
            ), info, origin, key, *get_family_and_degree(data, key)


def resource_reconcile(data):
    present = {(file.package_name, file.file_path) for file in data.package_files}
    requested = {(package, path) for package, _ in present for path in REQUESTED}
    for key in present | requested | set(get_declared_fields(data)):
        flags = [key in requested, key in get_declared_fields(data), key in present]
        if key[1] != "datapackage.json":
            yield *key, *flags, ["not_requested", "undeclared", "missing_file", "load"][
                [*flags, False].index(False)
            ]


def load_counts(data):
    records_by_file = group_by(classify_records(data), lambda record: record[0].id)
    for resource in parse_csv_resources(data):
        kinds = [kind for _, _, kind, _ in records_by_file[resource.id]]
        yield "csv", *resource.key, len(kinds), kinds.count("blank"), kinds.count(
            "data"
        ) * (resource.status == "ok")
    for folder, files in group_by(
        validate_files(data), lambda file: (file.domain_dir, file.repo_label)
    ).items():
        reasons = [file.reason for file in files]
        yield "xml", *folder, len(files), reasons.count("empty"), reasons.count(None)
