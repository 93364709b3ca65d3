"""The reports' results stated in plain SQL (DuckDB dialect).

Each constant computes the same rows as the report of the same name, over
views named after the landed tables (bronze_clients, bronze_achats,
refresh_log, store_collections), with the default clock 2026-07-01 00:00:00.
They exist to cross-check the Spark plans with an independent engine.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-07-01 00:00:00'"

_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None')"
_NUMBER = "regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?')"
_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
         "THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END")


def _num(c: str) -> str:
    return f"(CASE WHEN {_NUMBER.format(c=c)} THEN TRY_CAST({c} AS DOUBLE) END)"


def _date(c: str) -> str:
    return "(" + _DATE.format(c=c) + ")"


def _tok(c: str) -> str:
    return f"({c} IS NULL OR {c} IN {_NULL_TOKENS})"


def _money(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(38, 6))) AS DOUBLE)"


_REQUIRED = (f"SELECT * FROM bronze_achats WHERE id_achat IS NOT NULL AND id_client IS NOT NULL "
             f"AND NOT {_tok('date_achat')} AND {_num('montant')} IS NOT NULL")

_SILVER = f"""
population AS (
  SELECT * FROM ({_REQUIRED}) r WHERE {_num('montant')} >= 0
),
bound AS (
  SELECT COUNT(*) AS n_rows, quantile_cont({_num('montant')}, 0.99) AS p99,
         2 * quantile_cont({_num('montant')}, 0.99) AS upper_bound
  FROM population
),
valid_achats AS (
  SELECT id_achat, id_client, CAST({_date('date_achat')} AS DATE) AS date_achat,
         {_num('montant')} AS montant,
         CASE WHEN produit IN {_NULL_TOKENS} THEN NULL ELSE produit END AS produit,
         source_file, line_no
  FROM population, bound
  WHERE {_num('montant')} <= bound.upper_bound
    AND {_date('date_achat')} BETWEEN {AS_OF} - INTERVAL 3650 DAY AND {AS_OF}
),
clean_achats_ordered AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_achat ORDER BY source_file, line_no) AS rn
    FROM valid_achats) WHERE rn = 1
),
clean_achats AS (
  SELECT id_achat, id_client, date_achat, montant, produit FROM clean_achats_ordered
),
valid_clients AS (
  SELECT id_client, nom, email, CAST({_date('date_inscription')} AS DATE) AS date_inscription,
         CASE WHEN pays IN {_NULL_TOKENS} THEN NULL ELSE pays END AS pays, source_file, line_no
  FROM bronze_clients
  WHERE id_client IS NOT NULL AND NOT {_tok('nom')} AND NOT {_tok('email')}
    AND NOT {_tok('date_inscription')} AND contains(email, '@')
    AND {_date('date_inscription')} <= {AS_OF}
),
clean_clients AS (
  SELECT id_client, nom, email, date_inscription, pays FROM (
    SELECT *, row_number() OVER (PARTITION BY id_client ORDER BY source_file, line_no) AS rn
    FROM valid_clients) WHERE rn = 1
),
fact_achats AS (
  SELECT a.id_achat, a.id_client, a.date_achat, a.montant, a.produit,
         c.nom, c.email, c.date_inscription, c.pays,
         strftime(a.date_achat, '%Y-%m') AS annee_mois,
         strftime(CAST(date_trunc('week', a.date_achat) AS DATE), '%Y-%m-%d') || '/' ||
         strftime(CAST(date_trunc('week', a.date_achat) AS DATE) + 6, '%Y-%m-%d') AS annee_semaine
  FROM clean_achats a LEFT JOIN clean_clients c ON a.id_client = c.id_client
)"""


def _with(body: str) -> str:
    """The silver and fact CTEs followed by ``body`` (which may add CTEs
    by starting with a comma)."""
    return f"WITH {_SILVER}\n{body}"


def _measures(key_sql: str, key_name: str, where: str = "") -> str:
    return _with(f"""SELECT {key_sql} AS {key_name}, {_money('montant')} AS ca_total,
       {_money('montant')} / COUNT(*) AS panier_moyen, COUNT(*) AS nb_achats,
       COUNT(DISTINCT id_client) AS nb_clients
FROM fact_achats {where} GROUP BY 1""")


DROP_NULL_REQUIRED_SQL = _REQUIRED

FILTER_EMAIL_SQL = "SELECT * FROM bronze_clients WHERE email IS NOT NULL AND contains(email, '@')"

FILTER_NON_NEGATIVE_SQL = f"SELECT * FROM bronze_achats WHERE {_num('montant')} >= 0"

AMOUNT_P99_SQL = _with("SELECT n_rows, p99, upper_bound FROM bound")

FILTER_OUTLIERS_SQL = _with(f"""SELECT id_achat, id_client, date_achat, montant, produit, source_file,
       line_no, ingested_at
FROM population, bound WHERE {_num('population.montant')} <= bound.upper_bound""")

FILTER_NOT_FUTURE_SQL = f"SELECT * FROM bronze_achats WHERE {_date('date_achat')} <= {AS_OF}"

FILTER_MAX_AGE_SQL = (f"SELECT * FROM bronze_achats "
                      f"WHERE {_date('date_achat')} >= {AS_OF} - INTERVAL 3650 DAY")

PARSE_DATE_SQL = f"""SELECT date_text, {_date('date_text')} AS parsed_at,
       CAST({_date('date_text')} AS DATE) AS parsed_date,
       strftime(CAST({_date('date_text')} AS DATE), '%Y-%m-%d') AS date_iso
FROM (SELECT DISTINCT date_achat AS date_text FROM bronze_achats WHERE date_achat IS NOT NULL)"""

NORMALIZE_TYPES_SQL = f"""SELECT id_achat, id_client, CAST({_date('date_achat')} AS DATE) AS date_achat,
       {_num('montant')} AS montant,
       CASE WHEN produit IN {_NULL_TOKENS} THEN NULL ELSE produit END AS produit,
       source_file, line_no
FROM bronze_achats"""

COUNT_DUPLICATES_SQL = """SELECT 'clients' AS table_name, COUNT(*) AS rows_with_key,
       COUNT(DISTINCT id_client) AS distinct_keys, COUNT(*) - COUNT(DISTINCT id_client) AS duplicates
FROM bronze_clients WHERE id_client IS NOT NULL
UNION ALL
SELECT 'achats', COUNT(*), COUNT(DISTINCT id_achat), COUNT(*) - COUNT(DISTINCT id_achat)
FROM bronze_achats WHERE id_achat IS NOT NULL"""

DEDUP_KEEP_FIRST_SQL = """SELECT id_achat, id_client, date_achat, montant, produit, source_file, line_no, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY id_achat ORDER BY source_file, line_no) AS rn
      FROM bronze_achats WHERE id_achat IS NOT NULL) WHERE rn = 1"""

CLEAN_CLIENTS_SQL = _with("SELECT * FROM clean_clients")

CLEAN_ACHATS_SQL = _with("SELECT * FROM clean_achats")

DIM_CLIENTS_SQL = CLEAN_CLIENTS_SQL

CLEANING_REPORT_SQL = _with("""SELECT 'clients' AS table_name, (SELECT COUNT(*) FROM bronze_clients) AS rows_read,
       (SELECT COUNT(*) FROM bronze_clients) - (SELECT COUNT(*) FROM valid_clients) AS removed_by_rules,
       (SELECT COUNT(*) FROM valid_clients) AS before_dedup,
       (SELECT COUNT(*) FROM valid_clients) - (SELECT COUNT(*) FROM clean_clients) AS duplicates,
       (SELECT COUNT(*) FROM clean_clients) AS kept
UNION ALL
SELECT 'achats', (SELECT COUNT(*) FROM bronze_achats),
       (SELECT COUNT(*) FROM bronze_achats) - (SELECT COUNT(*) FROM valid_achats),
       (SELECT COUNT(*) FROM valid_achats),
       (SELECT COUNT(*) FROM valid_achats) - (SELECT COUNT(*) FROM clean_achats),
       (SELECT COUNT(*) FROM clean_achats)""")

FACT_JOIN_SQL = _with("""SELECT id_achat, id_client, date_achat, montant, produit, nom, email,
       date_inscription, pays FROM fact_achats""")

FACT_ACHATS_SQL = _with("SELECT * FROM fact_achats")

ORPHAN_ACHATS_SQL = _with(f"""SELECT id_client, COUNT(*) AS nb_achats, {_money('montant')} AS ca_total
FROM clean_achats a WHERE NOT EXISTS (SELECT 1 FROM clean_clients c WHERE c.id_client = a.id_client)
GROUP BY id_client""")

REVENUE_PER_CLIENT_SQL = _with(f"""SELECT id_client, {_money('montant')} AS ca_total, COUNT(*) AS nb_achats,
       {_money('montant')} / COUNT(*) AS panier_moyen, max(pays) AS pays
FROM fact_achats GROUP BY id_client""")

KPI_TOTALS_SQL = _with(f"""SELECT COALESCE({_money('montant')}, 0) AS ca_total, COUNT(*) AS nb_achats_total,
       {_money('montant')} / NULLIF(COUNT(*), 0) AS panier_moyen FROM fact_achats""")

KPI_DISTINCT_CLIENTS_SQL = _with("SELECT COUNT(DISTINCT id_client) AS nb_clients_uniques FROM fact_achats")

KPI_REVENUE_PER_CLIENT_SQL = _with(f"""SELECT {_money('montant')} / NULLIF(COUNT(DISTINCT id_client), 0)
       AS montant_moyen_par_client FROM fact_achats""")

KPI_DISTRIBUTION_SQL = _with("""SELECT quantile_cont(montant, 0.5) AS montant_median,
       stddev_samp(montant) AS montant_std, min(montant) AS montant_min, max(montant) AS montant_max
FROM fact_achats""")

_GROWTH = f"""monthly AS (
  SELECT date_trunc('month', date_achat) AS m, {_money('montant')} AS ca FROM fact_achats GROUP BY 1
),
last_two AS (SELECT ca, row_number() OVER (ORDER BY m DESC) AS k FROM monthly),
growth AS (
  SELECT CASE WHEN (SELECT COUNT(*) FROM monthly) >= 2 AND (SELECT ca FROM last_two WHERE k = 2) <> 0
    THEN ((SELECT ca FROM last_two WHERE k = 1) - (SELECT ca FROM last_two WHERE k = 2))
         * 100.0 / (SELECT ca FROM last_two WHERE k = 2) END AS taux_croissance_mensuel
)"""

KPI_MONTHLY_GROWTH_SQL = _with(f""", {_GROWTH}
SELECT taux_croissance_mensuel FROM growth""")

KPIS_SQL = _with(f""", {_GROWTH}
SELECT COALESCE({_money('montant')}, 0) AS ca_total, COUNT(*) AS nb_achats_total,
       {_money('montant')} / NULLIF(COUNT(*), 0) AS panier_moyen,
       COUNT(DISTINCT id_client) AS nb_clients_uniques,
       {_money('montant')} / NULLIF(COUNT(DISTINCT id_client), 0) AS montant_moyen_par_client,
       (SELECT taux_croissance_mensuel FROM growth) AS taux_croissance_mensuel,
       quantile_cont(montant, 0.5) AS montant_median, stddev_samp(montant) AS montant_std,
       min(montant) AS montant_min, max(montant) AS montant_max
FROM fact_achats""")

AGG_JOUR_SQL = _measures("date_achat", "date")
AGG_SEMAINE_SQL = _measures("annee_semaine", "semaine")
AGG_MOIS_SQL = _measures("annee_mois", "mois")
CA_PAR_PAYS_SQL = _measures("pays", "pays", "WHERE pays IS NOT NULL")

CA_PAR_PRODUIT_SQL = _with(f"""SELECT produit, {_money('montant')} AS ca_total, COUNT(*) AS nb_achats,
       {_money('montant')} / COUNT(*) AS panier_moyen
FROM fact_achats WHERE produit IS NOT NULL GROUP BY produit""")

AGG_MOIS_PAYS_SQL = _with(f"""SELECT annee_mois AS mois, pays, {_money('montant')} AS ca_total,
       {_money('montant')} / COUNT(*) AS panier_moyen, COUNT(*) AS nb_achats,
       COUNT(DISTINCT id_client) AS nb_clients
FROM fact_achats WHERE pays IS NOT NULL GROUP BY 1, 2""")

AGG_MOIS_PRODUIT_SQL = _with(f"""SELECT annee_mois AS mois, produit, {_money('montant')} AS ca_total,
       COUNT(*) AS nb_achats, {_money('montant')} / COUNT(*) AS panier_moyen
FROM fact_achats WHERE produit IS NOT NULL GROUP BY 1, 2""")

REVENUE_SHARE_PAYS_SQL = _with(f"""SELECT pays, ca_total,
       100.0 * ca_total / NULLIF(SUM(CAST(ca_total AS DECIMAL(38, 6))) OVER (), 0) AS part_pct
FROM (SELECT pays, {_money('montant')} AS ca_total FROM fact_achats WHERE pays IS NOT NULL GROUP BY pays)""")

REVENUE_SHARE_PRODUIT_SQL = _with(f"""SELECT produit, ca_total,
       100.0 * ca_total / NULLIF(SUM(CAST(ca_total AS DECIMAL(38, 6))) OVER (), 0) AS part_pct
FROM (SELECT produit, {_money('montant')} AS ca_total FROM fact_achats WHERE produit IS NOT NULL
      GROUP BY produit)""")

SORT_BY_REVENUE_SQL = _with(f"""SELECT CAST(row_number() OVER (ORDER BY ca_total DESC, pays) AS INTEGER) AS rang, *
FROM (SELECT pays, {_money('montant')} AS ca_total, {_money('montant')} / COUNT(*) AS panier_moyen,
             COUNT(*) AS nb_achats, COUNT(DISTINCT id_client) AS nb_clients
      FROM fact_achats WHERE pays IS NOT NULL GROUP BY pays)""")

TIME_SERIES_SQL = _with(f"""SELECT annee_mois AS periode, CAST(annee_mois || '-01' AS DATE) AS period_start,
       {_money('montant')} AS ca_total, COUNT(*) AS nb_achats,
       CAST(row_number() OVER (ORDER BY annee_mois) AS INTEGER) AS rang
FROM fact_achats GROUP BY annee_mois""")

DIM_PRODUITS_SQL = _with("""SELECT row_number() OVER (ORDER BY first_src, first_line) AS id_produit, produit
FROM (SELECT produit, arg_min(source_file, (source_file, line_no)) AS first_src,
             arg_min(line_no, (source_file, line_no)) AS first_line
      FROM clean_achats_ordered GROUP BY produit)""")

DIM_DATES_SQL = _with("""SELECT date_achat AS date, day(date_achat) AS jour, month(date_achat) AS mois,
       year(date_achat) AS annee, dayname(date_achat) AS jour_semaine, weekofyear(date_achat) AS semaine,
       quarter(date_achat) AS trimestre, row_number() OVER (ORDER BY date_achat) AS id_date
FROM (SELECT DISTINCT date_achat FROM clean_achats)""")

DISTINCT_VALUES_SQL = _with("""SELECT DISTINCT 'produit' AS kind, produit AS value FROM clean_achats
UNION ALL
SELECT DISTINCT 'date', strftime(date_achat, '%Y-%m-%d') FROM clean_achats""")

CALENDAR_PARTS_SQL = _with("""SELECT d AS date, day(d) AS jour, month(d) AS mois, year(d) AS annee,
       dayname(d) AS jour_semaine, weekofyear(d) AS semaine, quarter(d) AS trimestre
FROM (SELECT DISTINCT date_inscription AS d FROM clean_clients)""")

PERIOD_LABELS_SQL = _with("SELECT DISTINCT date_achat AS date, annee_mois, annee_semaine FROM fact_achats")

AMOUNT_HISTOGRAM_SQL = _with("""SELECT bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, COUNT(*) AS n
FROM (SELECT CASE WHEN hi = lo THEN 1 ELSE LEAST(CAST(floor((montant - lo) / w) AS INTEGER) + 1, 50) END AS bin,
             lo, w
      FROM fact_achats, (SELECT min(montant) AS lo, max(montant) AS hi, (max(montant) - min(montant)) / 50.0 AS w
                         FROM fact_achats) b)
GROUP BY bin, lo, w""")

AMOUNT_BOX_STATS_SQL = _with("""SELECT q1, med AS median, q3,
       min(montant) FILTER (WHERE montant >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(montant) FILTER (WHERE montant <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       COUNT(*) FILTER (WHERE montant < q1 - 1.5 * (q3 - q1) OR montant > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM fact_achats, (SELECT quantile_cont(montant, 0.25) AS q1, quantile_cont(montant, 0.5) AS med,
                          quantile_cont(montant, 0.75) AS q3 FROM fact_achats) q
GROUP BY q1, med, q3""")

PREVIEW_SQL = _with("""SELECT id_achat, id_client, date_achat, montant, produit, pays,
       (SELECT COUNT(*) FROM fact_achats) AS n_loaded
FROM fact_achats ORDER BY id_achat LIMIT 100""")

PAGINATE_SQL = _with("""SELECT *, COUNT(*) OVER () AS page_size FROM (
  SELECT *, row_number() OVER (ORDER BY id_achat) AS position FROM fact_achats)
WHERE position BETWEEN 1 AND 1000""")

_TYPED_LOG = """typed_log AS (
  SELECT log_id, collection,
    CASE WHEN regexp_full_match(write_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
         THEN TRY_CAST(replace(write_start, 'T', ' ') AS TIMESTAMP) END AS write_start,
    CASE WHEN regexp_full_match(write_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
         THEN TRY_CAST(replace(write_end, 'T', ' ') AS TIMESTAMP) END AS write_end,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
         THEN TRY_CAST(replace("timestamp", 'T', ' ') AS TIMESTAMP) END AS logged_at,
    duration_seconds, record_count
  FROM refresh_log
)"""

REFRESH_LOG_TYPED_SQL = f"""WITH {_TYPED_LOG}
SELECT log_id, collection, write_start, write_end, logged_at,
       date_diff('microsecond', write_start, write_end) / 1e6 AS gap_seconds,
       duration_seconds, record_count FROM typed_log"""

_LATEST = f"""{_TYPED_LOG},
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY collection
                                 ORDER BY write_end DESC NULLS LAST, logged_at DESC NULLS LAST,
                                          log_id DESC NULLS LAST) AS rn
    FROM typed_log) WHERE rn = 1
)"""

LATEST_WRITE_SQL = f"""WITH {_LATEST}
SELECT collection, log_id, write_start, write_end, duration_seconds, record_count FROM latest"""

PUBLISH_VOLUME_DAILY_SQL = f"""WITH {_TYPED_LOG}
SELECT CAST(write_end AS DATE) AS day, collection, COUNT(*) AS n_writes, SUM(record_count) AS docs_written,
       CAST(SUM(CAST(duration_seconds AS DECIMAL(38, 9))) AS DOUBLE) AS write_seconds,
       max(duration_seconds) AS max_duration_seconds
FROM typed_log GROUP BY 1, 2"""


CLIENT_CHURN_BY_COUNTRY_SQL = _with("""SELECT pays, COUNT(*) AS nb_clients,
       COUNT(*) FILTER (WHERE derniere < DATE '2026-07-01' - 365) AS nb_clients_perdus
FROM (SELECT id_client, pays, MAX(date_achat) AS derniere FROM fact_achats WHERE pays IS NOT NULL GROUP BY ALL)
GROUP BY pays""")

COHORT_RETENTION_SQL = _with(f""", firsts AS (
  SELECT id_client, date_trunc('month', MIN(date_achat)) AS debut FROM fact_achats GROUP BY 1
), cells AS (
  SELECT debut, date_diff('month', debut, date_trunc('month', date_achat)) AS ecart,
         COUNT(DISTINCT id_client) AS nb, {_money('montant')} AS ca
  FROM fact_achats JOIN firsts USING (id_client) GROUP BY 1, 2
)
SELECT strftime(c.debut, '%Y-%m') AS cohorte, CAST(c.ecart AS INTEGER) AS mois_ecoules, c.nb AS nb_clients,
       c.ca AS ca_total, 100.0 * c.nb / z.nb AS taux_retention
FROM cells c JOIN cells z ON z.debut = c.debut AND z.ecart = 0""")

DIM_CLIENTS_HISTORY_SQL = _with(""", sent AS (
  SELECT v.*, CAST(l.landed AS DATE) AS landed,
         lag({'a': nom, 'b': email, 'c': v.date_inscription, 'd': v.pays}) OVER w AS before
  FROM valid_clients v
  JOIN (SELECT source_file, line_no, MIN(ingested_at) AS landed FROM bronze_clients GROUP BY ALL) l
    USING (source_file, line_no)
  WINDOW w AS (PARTITION BY id_client ORDER BY source_file, line_no)
), changed AS (
  SELECT * FROM sent
  WHERE before IS NULL OR nom <> before.a OR email <> before.b OR date_inscription <> before.c
     OR pays IS DISTINCT FROM before.d
)
SELECT id_client, CAST(row_number() OVER w AS INTEGER) AS version, nom, email, date_inscription, pays,
       landed AS valid_from, lead(landed) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM changed WINDOW w AS (PARTITION BY id_client ORDER BY source_file, line_no)""")

DUPLICATE_LOADS_SQL = " UNION ALL ".join(f"""SELECT '{table}' AS table_name, source_file, COUNT(*) AS n_lines,
       CAST(SUM(n) AS BIGINT) AS n_rows, MIN(n) AS min_copies, MAX(n) AS max_copies
FROM (SELECT source_file, line_no, COUNT(*) AS n FROM {table} GROUP BY ALL) GROUP BY source_file HAVING MAX(n) > 1"""
                                         for table in ("bronze_clients", "bronze_achats"))

AMOUNT_BY_LANDING_DELAY_SQL = _with(f"""SELECT CAST(landed - date_achat AS INTEGER) AS delay_days,
       COUNT(*) AS nb_achats, {_money('montant')} AS ca_total
FROM clean_achats_ordered
JOIN (SELECT source_file, line_no, CAST(MIN(ingested_at) AS DATE) AS landed FROM bronze_achats GROUP BY ALL)
  USING (source_file, line_no)
GROUP BY 1""")

IGNORED_CORRECTIONS_SQL = _with("""SELECT f.id_achat, f.montant, l.montant AS montant_dernier,
       l.montant - f.montant AS ecart, f.produit, l.produit AS produit_dernier
FROM clean_achats_ordered f
JOIN (SELECT *, row_number() OVER (PARTITION BY id_achat ORDER BY source_file DESC, line_no DESC) AS back
      FROM valid_achats) l ON l.id_achat = f.id_achat AND l.back = 1
WHERE f.id_client <> l.id_client OR f.date_achat <> l.date_achat OR f.montant <> l.montant
   OR f.produit IS DISTINCT FROM l.produit""")

QUARANTINE_REJECTS_SQL = _with(f""", judged AS (
  SELECT 'clients' AS table_name, id_client AS id, source_file, line_no,
         CASE WHEN id_client IS NULL OR {_tok('nom')} OR {_tok('email')} OR {_tok('date_inscription')} THEN 'missing'
              WHEN NOT contains(email, '@') THEN 'email'
              WHEN {_date('date_inscription')} IS NULL THEN 'date'
              WHEN {_date('date_inscription')} > {AS_OF} THEN 'future' END AS fault
  FROM bronze_clients
  UNION ALL
  SELECT 'achats', id_achat, source_file, line_no,
         CASE WHEN id_achat IS NULL OR id_client IS NULL OR {_tok('date_achat')} OR {_num('montant')} IS NULL
              THEN 'missing'
              WHEN {_num('montant')} < 0 THEN 'negative'
              WHEN {_num('montant')} > (SELECT upper_bound FROM bound) THEN 'outlier'
              WHEN {_date('date_achat')} IS NULL THEN 'date'
              WHEN {_date('date_achat')} > {AS_OF} THEN 'future'
              WHEN {_date('date_achat')} < {AS_OF} - INTERVAL 3650 DAY THEN 'too_old' END
  FROM bronze_achats
)
SELECT table_name, source_file, line_no, COALESCE(fault, 'duplicate') AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, fault, id ORDER BY source_file, line_no) AS rn FROM judged)
WHERE fault IS NOT NULL OR rn > 1""")


def _status(names: tuple[str, ...]) -> str:
    values = ", ".join(f"('{n}')" for n in names)
    return f"""WITH {_LATEST},
names(collection) AS (VALUES {values}),
status AS (
  SELECT n.collection, 'gold_' || n.collection AS full_collection_name,
         l.write_end AS write_timestamp, {AS_OF} AS read_timestamp,
         date_diff('microsecond', l.write_end, {AS_OF}) / 1e6 AS refresh_time_seconds,
         CASE WHEN l.write_end IS NOT NULL THEN l.duration_seconds END AS write_duration_seconds,
         COALESCE((SELECT SUM(doc_count) FROM store_collections s
                   WHERE s.collection = 'gold_' || n.collection), 0) AS record_count,
         CASE WHEN l.write_end IS NULL THEN 'No write metadata found' END AS error
  FROM names n LEFT JOIN latest l ON l.collection = 'gold_' || n.collection
)"""


_ALL = ("fact_achats", "dim_clients", "dim_produits", "dim_dates", "kpis", "agg_jour", "agg_semaine",
        "agg_mois", "ca_par_pays", "ca_par_produit")
_CHECKED = ("kpis", "fact_achats", "ca_par_pays", "dim_clients", "dim_produits", "agg_jour")

REFRESH_STATUS_SQL = _status(_ALL) + "\nSELECT * FROM status"

REFRESH_SUMMARY_SQL = _status(_CHECKED) + """
SELECT COUNT(*) AS n_collections, avg(refresh_time_seconds) AS avg_refresh,
       min(refresh_time_seconds) AS min_refresh, max(refresh_time_seconds) AS max_refresh
FROM status WHERE error IS NULL"""

REFRESH_RANKING_SQL = _status(_ALL) + """
SELECT collection, refresh_time_seconds, write_duration_seconds,
       CAST(row_number() OVER (ORDER BY refresh_time_seconds, collection) AS INTEGER) AS rang
FROM status WHERE error IS NULL"""

REFRESH_TIME_REPORT_SQL = _status(_CHECKED) + """
SELECT collection, refresh_time_seconds, write_duration_seconds,
       CAST(row_number() OVER (ORDER BY refresh_time_seconds, collection) AS INTEGER) AS rang
FROM status WHERE error IS NULL"""


def all_statements() -> dict[str, str]:
    """Every statement, keyed by the report it states."""
    return {name[:-4].lower(): value for name, value in globals().items()
            if name.endswith("_SQL") and isinstance(value, str)}
