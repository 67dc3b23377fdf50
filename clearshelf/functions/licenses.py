"""Licence name normalisation and the openness threshold."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, regexp_substr, when

from clearshelf.functions.text import normalize_code

# Minimum openness degree for a licence to count as open.
OPEN_DEGREE = 4

# The licence that the Berne Convention implies for a work that declares none.
BERNE_KEY = "berne/1971"


def license_key(raw_license: Column | str) -> Column:
    """Normalise a licence name or URL to its canonical key, ``label`` or ``label/version``.

    For a URL, the key is taken from after the first '/licenses/'. Other URLs and the spreadsheet error '#N/A'
    identify no licence and return null. 'inferring-xx' and 'inferredLicense-XX' become 'implied-xx'.
    """
    name = regexp_replace(
        normalize_code(raw_license), r"(?s)\A(?:.*?/licenses/|#n/a\z|.*://.*)", ""
    )
    name = regexp_replace(name, r"\A(?:inferring|inferredlicense)-", "implied-")
    return regexp_substr(name, lit(r"\A[^/]+(?:/[^/]+)?"))


def resolve_default_license(declared: Column, url: Column) -> Column:
    """Return a repository's declared default licence, or its licence URL if only the URL yields a key."""
    return when(
        license_key(declared).isNull() & license_key(url).isNotNull(), url
    ).otherwise(declared)


def mentioned_key(text: Column | str) -> Column:
    """Extract the key from the first '/licenses/label/version' in the text, or null if there is none."""
    return lower(
        regexp_substr(text, lit(r"(?i)(?<=/licenses/)[a-z0-9-]++/[0-9]+(?:\.[0-9]+)?"))
    )
