"""SQL fragments for the expected-result SQL that tests run on DuckDB.

The queries beside each job state in SQL what the job returns, over the input
tables registered as views under their own names. These helpers spell out
the shared rules once (space trimming, decimal-comma parsing, exact
half-away rounding, the validity test) so every statement uses the same text.
"""

from __future__ import annotations

from martkit.contract import NUTRITION, Contract

_NUMERAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def sql_trim(expr: str) -> str:
    """Strip U+0020 only."""
    return f"trim({expr}, ' ')"


def sql_parse_decimal_comma(expr: str) -> str:
    t = f"regexp_replace(replace({expr}, ',', '.'), '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_NUMERAL}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '-inf(inity)?') THEN '-inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '\\+?inf(inity)?') THEN 'inf'::DOUBLE END)"
    )


def sql_valid(contract: Contract = NUTRITION, prefix: str = "") -> str:
    """Every feature inside its closed range (NULL/NaN/inf fail)."""
    parts = [
        f"coalesce(NOT isnan({prefix}{f.name}) AND {prefix}{f.name} BETWEEN {f.low} AND {f.high}, false)"
        for f in contract.features
    ]
    return "(" + " AND ".join(parts) + ")"


def sql_round_half_away(expr: str, places: int) -> str:
    """Exact half-away rounding of a double (same two-product test as the
    Spark expression)."""
    s = float(10**places)
    two = 2.0 * s
    a = f"abs({expr})"
    w = f"floor({a} * {s})"
    p = f"({a} * {two})"
    g = f"({a} * 134217729.0)"
    hi = f"({g} - ({g} - {a}))"
    err = f"(({hi} * {two} - {p}) + ({a} - {hi}) * {two})"
    diff = f"(({p} - (2.0 * {w} + 1.0)) + {err})"
    mag = f"(({w} + CASE WHEN {diff} >= 0 THEN 1.0 ELSE 0.0 END) / {s})"
    return (f"(CASE WHEN {expr} IS NULL OR isnan({expr}) OR {a} >= {4503599627370496.0 / s} "
            f"THEN {expr} ELSE sign({expr}) * {mag} END)")


def sql_round_whole(expr: str) -> str:
    a = f"abs({expr})"
    return (f"(CASE WHEN {expr} IS NULL THEN NULL ELSE sign({expr}) * (floor({a}) + "
            f"CASE WHEN {a} - floor({a}) >= 0.5 THEN 1.0 ELSE 0.0 END) END)")


def sql_loaded_feed(contract: Contract = NUTRITION, table: str = "product_feed") -> str:
    """The feed as the loader types it."""
    cols = [f"{sql_trim(contract.text_source(t))} AS {t}" for t in contract.text]
    cols += [f"{sql_parse_decimal_comma(f.raw)} AS {f.name}" for f in contract.features]
    return f"SELECT {', '.join(cols)} FROM {table}"


def sql_fixed_centre_labels(contract: Contract, centres, source_sql: str) -> str:
    """Rows of `source_sql` with z_<feature> (standardised by the rows' mean
    and sample standard deviation, 0 for a constant feature) and cluster_id,
    the nearest of the fixed centres (original units), ties to the lower id."""
    names = contract.feature_names
    stats = ", ".join(f"avg({n}) AS m_{n}, stddev_samp({n}) AS s_{n}" for n in names)
    zs = ", ".join(
        f"CASE WHEN s_{n} IS NULL OR s_{n} = 0 THEN 0.0 ELSE ({n} - m_{n}) / s_{n} END AS z_{n}"
        for n in names
    )
    cz = []
    for i, c in enumerate(centres):
        terms = []
        for n, v in zip(names, c):
            zc = f"(CASE WHEN s_{n} IS NULL OR s_{n} = 0 THEN 0.0 ELSE ({float(v)} - m_{n}) / s_{n} END)"
            terms.append(f"(z_{n} - {zc}) * (z_{n} - {zc})")
        cz.append(f"({' + '.join(terms)}) AS d{i}")
    k = len(centres)
    whens = []
    for i in range(k - 1):
        cond = " AND ".join(f"d{i} <= d{j}" for j in range(i + 1, k))
        whens.append(f"WHEN {cond} THEN {i}")
    label = f"CASE {' '.join(whens)} ELSE {k - 1} END"
    return (
        f"WITH src AS ({source_sql}), st AS (SELECT {stats} FROM src), "
        f"zz AS (SELECT src.*, st.*, {zs} FROM src, st), "
        f"dd AS (SELECT zz.*, {', '.join(cz)} FROM zz) "
        f"SELECT dd.*, CAST({label} AS INTEGER) AS cluster_id FROM dd"
    )


def sql_silhouette(contract: Contract, labelled_sql: str) -> str:
    """Mean squared-Euclidean silhouette of `labelled_sql` (z_<feature>,
    cluster_id) from per-cluster size, vector sum and sum of squared norms:
    the mean distance from x to cluster C is |x|^2 + Q/N - 2 x.Y/N."""
    names = contract.feature_names
    norm = " + ".join(f"z_{n} * z_{n}" for n in names)
    sums = ", ".join(f"sum(z_{n}) AS y_{n}" for n in names)
    dot = " + ".join(f"p.z_{n} * c.y_{n}" for n in names)
    return (
        f"WITH lab AS ({labelled_sql}), "
        f"cs AS (SELECT cluster_id AS c_id, count(*) AS n, {sums}, sum({norm}) AS q FROM lab GROUP BY 1), "
        f"pd AS (SELECT p.rowid_ AS r, p.cluster_id, c.c_id, c.n, "
        f"({' + '.join(f'p.z_{n} * p.z_{n}' for n in names)}) + c.q / c.n - 2.0 * ({dot}) / c.n AS d "
        f"FROM (SELECT *, row_number() OVER () AS rowid_ FROM lab) p CROSS JOIN cs c), "
        f"per AS (SELECT r, max(CASE WHEN c_id = cluster_id THEN n END) AS own_n, "
        f"max(CASE WHEN c_id = cluster_id THEN d * n / nullif(n - 1, 0) END) AS a, "
        f"min(CASE WHEN c_id <> cluster_id THEN d END) AS b FROM pd GROUP BY r), "
        f"sc AS (SELECT CASE WHEN own_n = 1 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM per) "
        f"SELECT avg(s) AS silhouette, count(*) AS rows, "
        f"CAST((SELECT count(*) FROM cs) AS INTEGER) AS clusters FROM sc"
    )
