"""Explicit schemas for all input tables. No types are inferred: years, codes and versions are strings."""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_COLUMNS = {
    "xml_files": "file_id domain_dir repo_label file_name file_text modified_at",
    "docs": "doc_id repo_label dtd_id repos_pid xcontent info kx info_modified",
    "law_docs": "line_id country doc_type doc_year doc_code license licensemode url_html url_pdf recorded_at",
    "citations": (
        "citation_id jurisdiction doc_type doc_year doc_code theme_id is_open citation_mechanism"
        " citation_rule citation_text url_html local_comments recorded_at"
    ),
    "law_texts": "doc_id repo_label repos_pid xcontent",
    "themes": "theme_id theme_label theme_kind law_key",
    "package_files": "file_id package_name file_path file_text",
    "repositories": (
        "repo_label repo_name repo_url repo_ref_id country legal_sys berne_conv dft_license docs_lang"
    ),
    "dtds": "dtd_id dtd_domain dtd_label dtd_label_family dtd_label_vers dtd_doctype_string url_definition",
    "journals": "jou_id jou_dft_license jou_name",
    "xpath_rules": "line_id jkey_group jkey transducer xpath_str dtds xpath_ns",
    "license_families": "fam_name fam_info",
    "license_feed": "line_id sheet id_label id_version lic_name fam_name name_of_equiv lic_url",
}

# All other columns are strings.
_TYPES = {
    **dict.fromkeys(
        ["file_id", "doc_id", "dtd_id", "line_id", "citation_id", "theme_id"],
        LongType(),
    ),
    **dict.fromkeys(["modified_at", "info_modified", "recorded_at"], TimestampType()),
}

SCHEMAS = {
    table: StructType(
        [
            StructField(name, _TYPES.get(name, StringType()))
            for name in column_names.split()
        ]
    )
    for table, column_names in _COLUMNS.items()
}

# Reference tables whose size does not grow with the corpus.
REGISTRIES = {
    "repositories",
    "dtds",
    "journals",
    "xpath_rules",
    "license_families",
    "license_feed",
}

# The catalogue table that stores each feed's valid rows. It can be read in place of the feed.
LOADED_TABLE_NAMES = {"xpath_rules": "rules", "license_feed": "licenses"}

# The JSON column in which a registry stores source columns that are not in its schema.
INFO_COLUMNS = {"repositories": "repo_info", "license_feed": "lic_info"}

# The descriptor file that lists a data package's resources.
DESCRIPTOR_PATH = "datapackage.json"

# Defaults for columns missing from a feed. Nulls in an existing column are not replaced.
COLUMN_DEFAULTS = {
    "xpath_rules": {"jkey_group": "1"},
    "license_feed": {"id_version": ""},
}

# Maps alternative headers in curated sheets, after normalisation, to schema column names.
HEADER_ALIASES = {
    "repositories": {
        "label": "repo_label",
        "name": "repo_name",
        "url": "repo_url",
        "repo_refid": "repo_ref_id",
        "repo_wikidataid": "repo_ref_id",
        "legalsys": "legal_sys",
        "berneconv": "berne_conv",
    },
    "journals": {"jou_dftlicense": "jou_dft_license"},
    "license_families": {"name": "fam_name"},
    "license_feed": {"name": "lic_name", "family": "fam_name", "url": "lic_url"},
    "citations": {
        "local": "jurisdiction",
        "isopen": "is_open",
        "citation_texts": "citation_text",
    },
}

# ID columns that are optional in CSV files. If omitted, records are numbered in file order.
ORDER_COLUMNS = ("line_id", "file_id", "citation_id")
