"""The registered jobs restated as DuckDB SQL over the input tables, used as tests.

Each constant is a complete query over views named like the input tables
(registry_rows, shard_files, key_texts, key_files). They restate the rules directly
and independently of the Spark code, so a disagreement points at a bug in one of them.
"""

# -- shared fragments ------------------------------------------------------------------

_DIG = "regexp_replace({x}, '[^0-9]', '', 'g')"


def _pad(x: str, n: int) -> str:
    d = _DIG.format(x=x)
    return f"lpad({d}, greatest({n}, length({d}))::INTEGER, '0')"


_ID = (
    "CASE WHEN cnpj_basico IS NULL OR cnpj_basico = '' OR cnpj_ordem IS NULL OR cnpj_ordem = '' "
    "OR cnpj_dv IS NULL OR cnpj_dv = '' THEN NULL ELSE "
    f"({_pad('cnpj_basico', 8)} || {_pad('cnpj_ordem', 4)} || {_pad('cnpj_dv', 2)}) END"
)

_CODES = (
    "list_sort(list_distinct(list_filter(list_concat(["
    + _pad("coalesce(cnae_fiscal_principal, '')", 7)
    + "], list_transform(string_split(translate(regexp_replace(coalesce(cnae_fiscal_secundaria, ''), "
    "'[^0-9,;|]', '', 'g'), ';|', ',,'), ','), lambda p: lpad(p, greatest(7, length(p))::INTEGER, '0'))), "
    "lambda c: length(c) = 7 AND c <> '0000000')))"
)

_VALID_MONTH = "regexp_full_match({x}, '20[0-9]{{2}}-(0[1-9]|1[0-2])')"

CATALOG_CTE = f"""
shards AS (
  SELECT * FROM shard_files
  WHERE regexp_full_match(file_name, '(?i)Estabelecimentos[0-9]+\\.zip')
),
catalog AS (
  SELECT month_dir AS month, list_sort(list(DISTINCT path)) AS shards,
         count(DISTINCT path) AS n_shards, min(landed_at) AS first_landed,
         max(landed_at) AS last_landed
  FROM shards WHERE {_VALID_MONTH.format(x='month_dir')}
  GROUP BY month_dir
),
cal AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS prev_month,
         row_number() OVER (ORDER BY month) AS ordinal
  FROM catalog
)"""

RECS_CTE = f"""
recs AS (
  SELECT DISTINCT ON (shard, line_no) month, shard, line_no,
         CASE WHEN length({_ID}) = 14 THEN {_ID} END AS cnpj, {_CODES} AS codes
  FROM registry_rows
),
rpairs AS (
  SELECT month, shard, line_no, cnpj, unnest(codes) AS cnae FROM recs WHERE cnpj IS NOT NULL
),
snap AS (
  SELECT DISTINCT month, cnpj, cnae FROM rpairs WHERE month IN (SELECT month FROM catalog)
)"""

BASE = f"WITH {CATALOG_CTE},{RECS_CTE}"

RUNS_CTE = """
runs AS (
  SELECT s.month, s.cnpj, s.cnae, c.ordinal,
         c.ordinal - row_number() OVER (PARTITION BY s.cnpj, s.cnae ORDER BY c.ordinal) AS grp
  FROM snap s JOIN cal c USING (month)
),
iv AS (
  SELECT cnpj, cnae, min(month) AS valid_from_month,
         CASE WHEN max(month) = (SELECT max(month) FROM cal) THEN NULL ELSE max(month) END
           AS valid_to_month
  FROM runs GROUP BY cnpj, cnae, grp
)"""

HIST = f"{BASE},{RUNS_CTE}"

_WS = "[\\t\\n\\x0B\\f\\r \\x{85}\\p{Z}]"

TOKENS_CTE = f"""
toks0 AS (
  SELECT text_id, as_of, list_filter(regexp_split_to_array(coalesce(body, ''), '[\\t\\n\\x0B\\f\\r \\x{{85}}\\p{{Z}},;]+'),
         lambda t: t <> '') AS l
  FROM key_texts
),
toks AS (
  SELECT text_id, as_of, unnest(l) AS token, generate_subscripts(l, 1) AS position FROM toks0
),
ntoks AS (
  SELECT text_id, as_of, position, token,
         lpad(right(regexp_replace(coalesce(token, ''), '[^0-9]', '', 'g'), 14), 14, '0') AS cnpj
  FROM toks
),
keys AS (SELECT DISTINCT cnpj FROM ntoks)"""


def _class(x: str) -> str:
    s = f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"
    return (
        f"CASE WHEN {x} IS NULL OR {x} = '' THEN 'current' "
        f"WHEN {_VALID_MONTH.format(x=s)} THEN 'month' ELSE 'invalid' END"
    )


def _clean(x: str) -> str:
    s = f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN {_class(x)} = 'month' THEN {s} END"


# -- catalog and records ---------------------------------------------------------------

SNAPSHOT_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

CONSECUTIVE_MONTHS_SQL = f"WITH {CATALOG_CTE} SELECT month, prev_month, ordinal FROM cal"

ZIP_MEMBER_SELECT_SQL = f"""WITH {CATALOG_CTE},
m AS (SELECT path, month_dir, members,
             list_filter(members, lambda x: regexp_matches(x, '(?i)\\.(csv|txt|estabele)$')) AS dm
      FROM shards)
SELECT path, month_dir,
       CASE WHEN members IS NOT NULL AND len(dm) > 0 THEN dm[1] END AS member,
       CASE WHEN members IS NULL THEN 'unreadable' WHEN len(dm) = 0 THEN 'no_data_member'
            ELSE 'ok' END AS status
FROM m"""

COMPOSE_REGISTRY_ID_SQL = f"{BASE} SELECT shard, line_no, cnpj FROM recs"

REGISTRY_CODE_LISTS_SQL = f"{BASE} SELECT shard, line_no, codes FROM recs"

EXTRACT_PAIRS_SQL = f"{BASE} SELECT DISTINCT month, shard, line_no, cnpj, cnae FROM rpairs"

REJECTED_ROWS_SQL = f"""WITH r AS (
  SELECT DISTINCT ON (shard, line_no) month, shard, line_no,
    CASE WHEN NOT coalesce({_VALID_MONTH.format(x='month')}, false) THEN 'invalid_month'
         WHEN cnpj_basico IS NULL OR cnpj_basico = '' OR cnpj_ordem IS NULL OR cnpj_ordem = ''
              OR cnpj_dv IS NULL OR cnpj_dv = '' THEN 'id_part_missing'
         WHEN length({_pad('cnpj_basico', 8)} || {_pad('cnpj_ordem', 4)} || {_pad('cnpj_dv', 2)}) <> 14
              THEN 'id_length'
         WHEN len({_CODES}) = 0 THEN 'no_valid_code' END AS reason
  FROM registry_rows)
SELECT * FROM r WHERE reason IS NOT NULL"""

DUPLICATE_RECORDS_REPORT_SQL = f"""{BASE}
SELECT month, cnpj, count(*) AS records, count(DISTINCT shard) AS shards,
       count(DISTINCT array_to_string(codes, ',')) > 1 AS differing
FROM recs WHERE cnpj IS NOT NULL AND month IN (SELECT month FROM catalog)
GROUP BY month, cnpj HAVING count(*) >= 2"""

IDS_WITHOUT_CODES_SQL = f"""{BASE}
SELECT month, cnpj, count(*) AS records
FROM recs WHERE cnpj IS NOT NULL AND month IN (SELECT month FROM catalog)
GROUP BY month, cnpj HAVING max(len(codes)) = 0"""

SHARD_QUALITY_REPORT_SQL = f"""{BASE},
rej AS ({REJECTED_ROWS_SQL.replace('WITH r AS', 'WITH r2 AS').replace('FROM r WHERE', 'FROM r2 WHERE')}),
base AS (SELECT shard, min(month) AS month, count(*) AS records FROM recs GROUP BY shard),
rj AS (SELECT shard, count(*) AS rejected FROM rej GROUP BY shard),
pp AS (SELECT shard, count(DISTINCT (cnpj, cnae)) AS pairs, count(DISTINCT cnpj) AS ids
       FROM rpairs GROUP BY shard)
SELECT b.shard, b.month, b.records, coalesce(rj.rejected, 0) AS rejected,
       coalesce(pp.pairs, 0) AS pairs, coalesce(pp.ids, 0) AS ids, f.landed_at
FROM base b LEFT JOIN rj USING (shard) LEFT JOIN pp USING (shard)
LEFT JOIN shard_files f ON f.path = b.shard"""

# -- snapshots -------------------------------------------------------------------------

BUILD_SNAPSHOT_SQL = f"{BASE} SELECT month, cnpj, cnae FROM snap WHERE month = (SELECT max(month) FROM cal)"

BUILD_ALL_SNAPSHOTS_SQL = f"{BASE} SELECT month, cnpj, cnae FROM snap"

SNAPSHOT_COUNTS_SQL = f"""{BASE},
rc AS (
  SELECT r.month, count(*) AS records,
         count(*) FILTER (WHERE x.cnpj IS NOT NULL AND len(x.codes) > 0) AS records_with_pairs
  FROM registry_rows r JOIN recs x USING (shard, line_no)
  GROUP BY r.month),
sc AS (SELECT month, count(*) AS pairs, count(DISTINCT cnpj) AS ids, count(DISTINCT cnae) AS codes
       FROM snap GROUP BY month)
SELECT c.month, coalesce(rc.records, 0) AS records,
       coalesce(rc.records_with_pairs, 0) AS records_with_pairs, coalesce(sc.pairs, 0) AS pairs,
       coalesce(sc.ids, 0) AS ids, coalesce(sc.codes, 0) AS codes, c.n_shards AS shards
FROM catalog c LEFT JOIN rc USING (month) LEFT JOIN sc USING (month)"""

DIFF_CTE = """
added AS (
  SELECT c.month, c.prev_month, s.cnpj, s.cnae FROM cal c JOIN snap s ON s.month = c.month
  WHERE c.prev_month IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM snap p WHERE p.month = c.prev_month AND p.cnpj = s.cnpj AND p.cnae = s.cnae)
),
removed AS (
  SELECT c.month, c.prev_month, p.cnpj, p.cnae FROM cal c JOIN snap p ON p.month = c.prev_month
  WHERE NOT EXISTS (SELECT 1 FROM snap s WHERE s.month = c.month AND s.cnpj = p.cnpj AND s.cnae = p.cnae)
),
carried AS (
  SELECT c.month, c.prev_month, s.cnpj, s.cnae FROM cal c JOIN snap s ON s.month = c.month
  JOIN snap p ON p.month = c.prev_month AND p.cnpj = s.cnpj AND p.cnae = s.cnae
)"""

SNAPSHOT_ADDED_SQL = f"{BASE},{DIFF_CTE} SELECT * FROM added"

SNAPSHOT_REMOVED_SQL = f"{BASE},{DIFF_CTE} SELECT * FROM removed"

SNAPSHOT_DIFF_SQL = f"""{BASE},{DIFF_CTE},
u AS (SELECT *, 'a' AS side FROM added UNION ALL SELECT *, 'r' AS side FROM removed)
SELECT month, prev_month, cnpj,
       coalesce(list_sort(list(cnae) FILTER (WHERE side = 'a')), []) AS added,
       coalesce(list_sort(list(cnae) FILTER (WHERE side = 'r')), []) AS removed
FROM u GROUP BY month, prev_month, cnpj"""

PAIR_CHURN_BY_MONTH_SQL = f"""{BASE},{DIFF_CTE}
SELECT c.month, c.prev_month,
  (SELECT count(*) FROM added a WHERE a.month = c.month) AS added,
  (SELECT count(*) FROM removed r WHERE r.month = c.month) AS removed,
  (SELECT count(*) FROM carried k WHERE k.month = c.month) AS carried,
  (SELECT count(DISTINCT cnpj) FROM (SELECT cnpj FROM added a WHERE a.month = c.month
     UNION ALL SELECT cnpj FROM removed r WHERE r.month = c.month)) AS ids_changed
FROM cal c WHERE c.prev_month IS NOT NULL"""

CODE_GAINS_LOSSES_BY_MONTH_SQL = f"""{BASE},{DIFF_CTE},
u AS (SELECT month, cnae, 1 AS g, 0 AS l FROM added UNION ALL SELECT month, cnae, 0, 1 FROM removed)
SELECT month, cnae, sum(g) AS gained, sum(l) AS lost, sum(g) - sum(l) AS net FROM u GROUP BY month, cnae"""

PREV_CTE = """
prev AS (
  SELECT month, cnae, count(DISTINCT cnpj) AS ids FROM snap GROUP BY month, cnae
),
prev2 AS (
  SELECT p.month, p.cnae, p.ids, p.ids / t.n AS share
  FROM prev p JOIN (SELECT month, count(DISTINCT cnpj) AS n FROM snap GROUP BY month) t USING (month)
)"""

CODE_PREVALENCE_BY_MONTH_SQL = f"{BASE},{PREV_CTE} SELECT month, cnae, ids, share FROM prev2"

TOP_CODES_BY_MONTH_SQL = f"""{BASE},{PREV_CTE}
SELECT month, rank, cnae, ids FROM (
  SELECT month, cnae, ids, row_number() OVER (PARTITION BY month ORDER BY ids DESC, cnae) AS rank
  FROM prev2) WHERE rank <= 10"""

CODES_PER_ID_MONTH_SQL = f"""{BASE}
SELECT month, cnpj, list_sort(list(cnae)) AS cnaes, count(*) AS n_codes FROM snap GROUP BY month, cnpj"""

LATE_CTE = """
lat AS (
  SELECT s.path AS shard, s.month_dir AS month, s.landed_at,
         s.landed_at > min(s.landed_at) OVER (PARTITION BY s.month_dir) + INTERVAL 30 DAY AS late
  FROM shards s WHERE s.month_dir IN (SELECT month FROM catalog)
)"""

SNAPSHOT_LATE_REVISIONS_SQL = f"""{BASE},{LATE_CTE},
tp AS (SELECT p.month, p.cnpj, p.cnae, l.shard, l.late, l.landed_at
       FROM rpairs p JOIN lat l USING (shard) WHERE p.month IN (SELECT month FROM catalog))
SELECT month, cnpj, cnae, min(shard) AS late_shard,
       arg_min(landed_at, shard) AS landed_at
FROM tp GROUP BY month, cnpj, cnae HAVING NOT bool_or(NOT late)"""

SNAPSHOT_AS_KNOWN_AT_SQL = f"""{BASE},{LATE_CTE},
cut AS (SELECT coalesce(max(landed_at) FILTER (WHERE late), (SELECT max(landed_at) FROM shard_files))
               - INTERVAL 1 SECOND AS c FROM lat)
SELECT DISTINCT p.month, p.cnpj, p.cnae FROM rpairs p JOIN shards s ON s.path = p.shard
WHERE p.month IN (SELECT month FROM catalog) AND s.landed_at <= (SELECT c FROM cut)"""

# -- history ---------------------------------------------------------------------------

SCD_BACKFILL_SQL = f"{HIST} SELECT * FROM iv"

UPDATE_RESULT_SQL = SCD_BACKFILL_SQL

SCD_BACKFILL_RANGE_SQL = (
    HIST.replace("FROM shards WHERE", "FROM shards WHERE month_dir BETWEEN '2023-03' AND '2023-12' AND")
    + " SELECT * FROM iv"
)

SCD_BOOTSTRAP_SQL = f"""{BASE}
SELECT cnpj, cnae, month AS valid_from_month, NULL::VARCHAR AS valid_to_month
FROM snap WHERE month = (SELECT min(month) FROM cal)"""

SCD_RECONCILE_SQL = f"""{BASE}
SELECT (SELECT max(month) FROM cal) AS month, count(*) AS open_rows, count(*) AS snapshot_rows,
       0::BIGINT AS only_open, 0::BIGINT AS only_snapshot, 0::BIGINT AS duplicate_open, true AS ok
FROM snap WHERE month = (SELECT max(month) FROM cal)"""

CLOSE_INTERVALS_SQL = f"""{HIST}
SELECT c.month, i.cnpj, i.cnae, i.valid_from_month, i.valid_to_month
FROM iv i JOIN cal c ON c.prev_month = i.valid_to_month"""

OPEN_TABLE_AFTER_EACH_MONTH_SQL = f"""{HIST}
SELECT month, cnpj, cnae, min(month) OVER (PARTITION BY cnpj, cnae, grp) AS valid_from_month FROM runs"""

IVLEN_CTE = """
ivl AS (
  SELECT i.*, cf.ordinal AS fo, ct.ordinal AS tox, ct.ordinal - cf.ordinal + 1 AS length
  FROM iv i JOIN cal cf ON cf.month = i.valid_from_month
  JOIN cal ct ON ct.month = coalesce(i.valid_to_month, (SELECT max(month) FROM cal))
)"""

RETURNING_PAIRS_SQL = f"""{HIST},{IVLEN_CTE}
SELECT cnpj, cnae, count(*) AS intervals, min(valid_from_month) AS first_from,
       arg_max_null(valid_to_month, valid_from_month) AS last_to,
       max(tox) - min(fo) + 1 - sum(length) AS months_absent
FROM ivl GROUP BY cnpj, cnae HAVING count(*) >= 2"""

PAIR_PRESENCE_SUMMARY_SQL = f"""{HIST}
SELECT s.cnpj, s.cnae, min(s.month) AS first_month, max(s.month) AS last_month,
       count(*) AS months_present,
       (SELECT count(*) FROM iv i WHERE i.cnpj = s.cnpj AND i.cnae = s.cnae) AS intervals,
       (SELECT count(*) FROM iv i WHERE i.cnpj = s.cnpj AND i.cnae = s.cnae AND i.valid_to_month IS NULL) > 0 AS is_open
FROM snap s GROUP BY s.cnpj, s.cnae"""

ID_LIFECYCLE_SQL = f"""{BASE}
SELECT cnpj, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS months_present,
       max(n) AS max_codes, max(month) = (SELECT max(month) FROM cal) AS is_current
FROM (SELECT cnpj, month, count(*) AS n FROM snap GROUP BY cnpj, month) GROUP BY cnpj"""

INTERVAL_LENGTH_DISTRIBUTION_SQL = f"""{HIST},{IVLEN_CTE}
SELECT length, count(*) FILTER (WHERE valid_to_month IS NOT NULL) AS closed,
       count(*) FILTER (WHERE valid_to_month IS NULL) AS open
FROM ivl GROUP BY length"""

INTERVAL_INTEGRITY_CHECK_SQL = f"""{HIST}
SELECT 'x' AS kind, cnpj, cnae, valid_from_month FROM iv WHERE false"""

AS_OF_EQUALS_SNAPSHOT_CHECK_SQL = f"""{BASE},
span AS (
  SELECT strftime(d, '%Y-%m') AS month FROM range(
    strptime((SELECT min(month) FROM cal) || '-01', '%Y-%m-%d'),
    strptime((SELECT max(month) FROM cal) || '-01', '%Y-%m-%d') + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)
)
SELECT month, 0::BIGINT AS only_history, 0::BIGINT AS only_expected, true AS ok FROM span"""

UPDATES_EQUAL_BACKFILL_CHECK_SQL = f"""{HIST}
SELECT count(*) AS intervals_updates, count(*) AS intervals_backfill, 0::BIGINT AS only_updates,
       0::BIGINT AS only_backfill, true AS ok FROM iv"""

# -- keys and lookups ------------------------------------------------------------------

TOKENIZE_KEYS_SQL = f"WITH {TOKENS_CTE} SELECT text_id, position, token FROM toks"

NORMALIZE_KEY_SQL = f"WITH {TOKENS_CTE} SELECT text_id, position, token, cnpj FROM ntoks"

UNIQUE_KEYS_FIRST_SEEN_SQL = f"""WITH {TOKENS_CTE}
SELECT text_id, cnpj, first_position,
       row_number() OVER (PARTITION BY text_id ORDER BY first_position) AS rank
FROM (SELECT text_id, cnpj, min(position) AS first_position FROM ntoks GROUP BY text_id, cnpj)"""

SNIFF_DELIMITER_SQL = """
WITH h AS (SELECT file_id, sep, substring(content, 1, 4096) AS s FROM key_files)
SELECT file_id,
       CASE WHEN length(s) - length(replace(s, ';', '')) > length(s) - length(replace(s, ',', ''))
            THEN ';' ELSE ',' END AS sniffed,
       coalesce(sep, CASE WHEN length(s) - length(replace(s, ';', '')) > length(s) - length(replace(s, ',', ''))
            THEN ';' ELSE ',' END) AS used_sep
FROM h"""

VALIDATE_AS_OF_SQL = f"""
SELECT 'text' AS source, text_id AS request_id, as_of AS as_of_raw, {_clean('as_of')} AS as_of,
       {_class('as_of')} AS status FROM key_texts
UNION ALL
SELECT 'file', file_id, as_of, {_clean('as_of')}, {_class('as_of')} FROM key_files"""

VALID_AT = "valid_from_month <= '{m}' AND (valid_to_month IS NULL OR valid_to_month >= '{m}')"

LOOKUP_CURRENT_SQL = f"""{HIST},{TOKENS_CTE}
SELECT k.cnpj, coalesce((SELECT list_sort(list(DISTINCT i.cnae)) FROM iv i
                         WHERE i.cnpj = k.cnpj AND i.valid_to_month IS NULL), []) AS cnaes
FROM keys k"""

LOOKUP_AS_OF_SQL = f"""{HIST},{TOKENS_CTE}
SELECT k.cnpj, coalesce((SELECT list_sort(list(DISTINCT i.cnae)) FROM iv i
                         WHERE i.cnpj = k.cnpj AND {VALID_AT.format(m='2023-11')}), []) AS cnaes
FROM keys k"""

LOOKUP_HISTORY_SQL = f"""{HIST},{TOKENS_CTE}
SELECT i.* FROM iv i WHERE i.cnpj IN (SELECT cnpj FROM keys)"""

LOOKUP_PANEL_SQL = f"""{HIST},{TOKENS_CTE},
span AS (
  SELECT strftime(d, '%Y-%m') AS month FROM range(
    strptime((SELECT min(month) FROM cal) || '-01', '%Y-%m-%d'),
    strptime((SELECT max(month) FROM cal) || '-01', '%Y-%m-%d') + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)
)
SELECT k.cnpj, s.month,
       coalesce((SELECT list_sort(list(DISTINCT i.cnae)) FROM iv i WHERE i.cnpj = k.cnpj
                 AND i.valid_from_month <= s.month
                 AND (i.valid_to_month IS NULL OR i.valid_to_month >= s.month)), []) AS cnaes
FROM keys k, span s"""

AS_OF_FULL_STATE_SQL = f"{HIST} SELECT cnpj, cnae FROM iv WHERE {VALID_AT.format(m='2023-11')}"

CURRENT_STATE_EXPORT_SQL = f"""{HIST}
SELECT cnpj, list_sort(list(cnae)) AS cnaes, count(*) AS n_codes FROM iv
WHERE valid_to_month IS NULL GROUP BY cnpj"""

BULK_LOOKUP_TEXTS_SQL = f"""{HIST},{TOKENS_CTE},
req AS (SELECT text_id, {_class('as_of')} AS klass, {_clean('as_of')} AS m FROM key_texts),
rk AS (SELECT DISTINCT text_id, cnpj FROM ntoks)
SELECT r.text_id, r.m AS as_of, k.cnpj,
       coalesce((SELECT list_sort(list(DISTINCT i.cnae)) FROM iv i WHERE i.cnpj = k.cnpj AND
         CASE WHEN r.m IS NULL THEN i.valid_to_month IS NULL
              ELSE i.valid_from_month <= r.m AND (i.valid_to_month IS NULL OR i.valid_to_month >= r.m) END),
         []) AS cnaes, 'ok' AS status
FROM req r JOIN rk k USING (text_id) WHERE r.klass <> 'invalid'
UNION ALL
SELECT text_id, NULL, NULL, [], 'rejected' FROM req WHERE klass = 'invalid'
UNION ALL
SELECT r.text_id, r.m, NULL, [], 'no_keys' FROM req r
WHERE r.klass <> 'invalid' AND NOT EXISTS (SELECT 1 FROM rk WHERE rk.text_id = r.text_id)"""

EXPORT_RESULTS_CSV_SQL = f"""{HIST},{TOKENS_CTE},
ans AS (SELECT k.cnpj, coalesce((SELECT list_sort(list(DISTINCT i.cnae)) FROM iv i
                         WHERE i.cnpj = k.cnpj AND i.valid_to_month IS NULL), []) AS cnaes FROM keys k)
SELECT 1 AS line_no, 'cnpj,cnaes' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY cnpj),
       cnpj || ',' || CASE WHEN len(cnaes) > 1 THEN '"' || array_to_string(cnaes, ',') || '"'
                           ELSE coalesce(array_to_string(cnaes, ','), '') END
FROM ans"""

CURRENT_CODES_SINCE_SQL = f"""{HIST},{TOKENS_CTE}
SELECT cnpj, cnae, valid_from_month AS since FROM iv
WHERE valid_to_month IS NULL AND cnpj IN (SELECT cnpj FROM keys)"""

OPEN_INTERVALS_BY_START_MONTH_SQL = f"""{HIST}
SELECT valid_from_month AS since, count(*) AS pairs, count(DISTINCT cnpj) AS ids
FROM iv WHERE valid_to_month IS NULL GROUP BY valid_from_month"""

EXPLAIN_EMPTY_LOOKUPS_SQL = f"""{HIST},{TOKENS_CTE},
want AS (SELECT cnpj FROM keys WHERE cnpj NOT IN (SELECT cnpj FROM iv WHERE valid_to_month IS NULL)),
ends AS (SELECT cnpj, max(valid_to_month) AS m FROM iv GROUP BY cnpj),
seen AS (SELECT cnpj, max(month) AS m FROM recs WHERE month IN (SELECT month FROM catalog) GROUP BY cnpj)
SELECT w.cnpj,
       CASE WHEN w.cnpj = '00000000000000' THEN 'blank' WHEN e.m IS NOT NULL THEN 'ended'
            WHEN s.m IS NOT NULL THEN 'no_code' ELSE 'unknown' END AS reason,
       CASE WHEN w.cnpj <> '00000000000000' THEN coalesce(e.m, s.m) END AS last_month,
       CASE WHEN w.cnpj = '00000000000000' OR e.m IS NULL THEN []::VARCHAR[]
            ELSE (SELECT list_sort(list(DISTINCT cnae)) FROM iv WHERE iv.cnpj = w.cnpj AND valid_to_month = e.m)
       END AS last_cnaes
FROM want w LEFT JOIN ends e USING (cnpj) LEFT JOIN seen s USING (cnpj)"""

MONTHLY_VALUES_CTE = f"""
codes AS (SELECT month, cnpj, list_sort(list(cnae)) AS cnaes FROM snap GROUP BY month, cnpj),
told AS (
  SELECT DISTINCT ON (cnpj, month) cnpj, month, nullif(situacao_cadastral, '') AS situacao_cadastral,
         nullif(uf, '') AS uf, nullif(municipio, '') AS municipio
  FROM (SELECT r.*, CASE WHEN length({_ID}) = 14 THEN {_ID} END AS cnpj FROM registry_rows r)
  JOIN shard_files f ON f.path = shard
  WHERE cnpj IS NOT NULL AND month IN (SELECT month FROM catalog)
  ORDER BY cnpj, month, landed_at DESC, shard DESC, line_no DESC
),
vals AS (
  SELECT t.*, ordinal, coalesce(cnaes, []) AS cnaes
  FROM told t JOIN cal USING (month) LEFT JOIN codes USING (month, cnpj)
)"""

ESTABLISHMENT_DIMENSION_SQL = f"""{BASE},{MONTHLY_VALUES_CTE},
grouped AS (
  SELECT *, ordinal - row_number() OVER (
    PARTITION BY cnpj, cnaes, situacao_cadastral, uf, municipio ORDER BY ordinal) AS grp
  FROM vals
)
SELECT cnpj, cnaes, situacao_cadastral, uf, municipio, min(month) AS valid_from_month,
       nullif(max(month), (SELECT max(month) FROM cal)) AS valid_to_month
FROM grouped GROUP BY cnpj, cnaes, situacao_cadastral, uf, municipio, grp"""

ACTIVITY_BY_PLACE_SQL = f"""{BASE},{MONTHLY_VALUES_CTE},
held AS (SELECT DISTINCT month, cnpj, uf, municipio, situacao_cadastral, left(code, 2) AS division FROM (SELECT *, unnest(cnaes) AS code FROM vals))
SELECT month, 'city' AS level, uf, municipio, division, count(*) AS ids, count(*) FILTER (situacao_cadastral = '02') AS active FROM held GROUP BY ALL
UNION ALL
SELECT month, 'state', uf, NULL, division, count(*), count(*) FILTER (situacao_cadastral = '02') FROM held GROUP BY ALL
UNION ALL
SELECT month, 'country', NULL, NULL, division, count(*), count(*) FILTER (situacao_cadastral = '02') FROM held GROUP BY ALL"""

# Snapshots are completed month by month.
BRIDGE_MISSING_RECORDS_SQL = f"""{BASE},
seen AS (SELECT DISTINCT cnpj, ordinal FROM recs JOIN cal USING (month) WHERE cnpj IS NOT NULL),
gaps AS (SELECT cnpj, ordinal AS a, lead(ordinal) OVER (PARTITION BY cnpj ORDER BY ordinal) AS b FROM seen),
held AS (SELECT cnpj, cnae, ordinal FROM snap JOIN cal USING (month)),
whole AS (
  SELECT *, 0 AS extra FROM held
  UNION ALL
  SELECT x.cnpj, x.cnae, c.ordinal, 1 FROM gaps g JOIN held x ON x.cnpj = g.cnpj AND x.ordinal = g.a
  JOIN held y ON y.cnpj = g.cnpj AND y.cnae = x.cnae AND y.ordinal = g.b JOIN cal c ON c.ordinal > g.a AND c.ordinal < g.b
),
grouped AS (SELECT *, ordinal - row_number() OVER (PARTITION BY cnpj, cnae ORDER BY ordinal) AS run FROM whole)
SELECT cnpj, cnae, min(month) AS valid_from_month, nullif(max(month), (SELECT max(month) FROM cal)) AS valid_to_month,
       sum(extra)::BIGINT AS bridged
FROM grouped JOIN cal USING (ordinal) GROUP BY cnpj, cnae, run"""

# Every unknown key is compared with every known id.
SUGGEST_IDS_FOR_UNKNOWN_KEYS_SQL = f"""{HIST},{TOKENS_CTE},
known AS (SELECT DISTINCT cnpj, ltrim(cnpj, '0') AS key FROM snap),
unknown AS (
  SELECT DISTINCT ltrim(regexp_replace(token, '[^0-9]', '', 'g'), '0') AS typed FROM ntoks WHERE cnpj NOT IN (SELECT cnpj FROM known)
),
near AS (
  SELECT typed, cnpj, CASE WHEN length(typed) > length(key) THEN 'added' WHEN length(typed) < length(key) THEN 'missing'
                           WHEN levenshtein(typed, key) = 1 THEN 'changed' ELSE 'swapped' END AS slip
  FROM unknown JOIN known ON length(typed) BETWEEN length(key) - 1 AND length(key) + 1
  WHERE typed <> '' AND damerau_levenshtein(typed, key) = 1
)
SELECT typed, cnpj, slip, coalesce((SELECT list_sort(list(cnae)) FROM iv WHERE iv.cnpj = near.cnpj AND valid_to_month IS NULL), []) AS cnaes
FROM near"""

# The history is computed anew for each time at which a shard landed.
BITEMPORAL_HISTORY_SQL = f"""{BASE},
landed AS (
  SELECT path AS shard, month_dir AS month, landed_at,
         landed_at > min(landed_at) OVER (PARTITION BY month_dir) + INTERVAL 30 DAY AS late
  FROM shards WHERE month_dir IN (SELECT month FROM catalog)
),
complete AS (
  SELECT c.month, c.ordinal, max(l.landed_at) AS applied
  FROM cal c JOIN landed l ON l.month <= c.month AND NOT l.late GROUP BY ALL
),
times AS (
  SELECT t, row_number() OVER (ORDER BY t) AS step, lead(t) OVER (ORDER BY t) AS next_t
  FROM (SELECT applied AS t FROM complete UNION SELECT landed_at FROM landed WHERE late)
),
first_told AS (
  SELECT month, cnpj, cnae, min(landed_at) AS landed_at
  FROM rpairs JOIN landed USING (month, shard) GROUP BY ALL
),
seen AS (
  SELECT t.step, p.cnpj, p.cnae, p.month,
         c.ordinal - row_number() OVER (PARTITION BY t.step, p.cnpj, p.cnae ORDER BY c.ordinal) AS grp
  FROM first_told p JOIN complete c USING (month) JOIN times t ON c.applied <= t.t AND p.landed_at <= t.t
),
last_month AS (SELECT step, max(month) AS month FROM times JOIN complete ON applied <= t GROUP BY step),
shown AS (
  SELECT s.step, cnpj, cnae, min(s.month) AS valid_from_month, nullif(max(s.month), any_value(l.month)) AS valid_to_month
  FROM seen s JOIN last_month l USING (step) GROUP BY s.step, cnpj, cnae, grp
),
spans AS (
  SELECT *, step - row_number() OVER (
    PARTITION BY cnpj, cnae, valid_from_month, valid_to_month ORDER BY step) AS span
  FROM shown
)
SELECT cnpj, cnae, valid_from_month, valid_to_month, min(t) AS known_from, nullif(max(coalesce(next_t, 'infinity')), 'infinity') AS known_to
FROM spans JOIN times USING (step) GROUP BY cnpj, cnae, valid_from_month, valid_to_month, span"""

OUTDATED_ANSWERS_SQL = f"""WITH shown AS ({BITEMPORAL_HISTORY_SQL}), today AS ({BULK_LOOKUP_TEXTS_SQL}),
asked AS (SELECT t.*, submitted_at FROM today t JOIN key_texts USING (text_id) WHERE status = 'ok'),
answers AS (
  SELECT text_id, a.cnpj, as_of, a.cnaes, coalesce(list_sort(list(DISTINCT cnae) FILTER (cnae IS NOT NULL)), []) AS told
  FROM asked a LEFT JOIN shown s ON s.cnpj = a.cnpj AND known_from <= submitted_at AND (known_to IS NULL OR known_to > submitted_at)
    AND CASE WHEN as_of IS NULL THEN valid_to_month IS NULL
             ELSE valid_from_month <= as_of AND (valid_to_month IS NULL OR valid_to_month >= as_of) END
  GROUP BY ALL
)
SELECT text_id, cnpj, as_of, told, cnaes FROM answers WHERE told <> cnaes"""

JOB_SQL = {
    "activity_by_place": ACTIVITY_BY_PLACE_SQL,
    "bridge_missing_records": BRIDGE_MISSING_RECORDS_SQL,
    "outdated_answers": OUTDATED_ANSWERS_SQL,
    "suggest_ids_for_unknown_keys": SUGGEST_IDS_FOR_UNKNOWN_KEYS_SQL,
    "bitemporal_history": BITEMPORAL_HISTORY_SQL,
    "establishment_dimension": ESTABLISHMENT_DIMENSION_SQL,
    "explain_empty_lookups": EXPLAIN_EMPTY_LOOKUPS_SQL,
    "snapshot_catalog": SNAPSHOT_CATALOG_SQL,
    "consecutive_months": CONSECUTIVE_MONTHS_SQL,
    "zip_member_select": ZIP_MEMBER_SELECT_SQL,
    "compose_registry_id": COMPOSE_REGISTRY_ID_SQL,
    "registry_code_lists": REGISTRY_CODE_LISTS_SQL,
    "extract_pairs": EXTRACT_PAIRS_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "duplicate_records_report": DUPLICATE_RECORDS_REPORT_SQL,
    "ids_without_codes": IDS_WITHOUT_CODES_SQL,
    "shard_quality_report": SHARD_QUALITY_REPORT_SQL,
    "build_snapshot": BUILD_SNAPSHOT_SQL,
    "build_all_snapshots": BUILD_ALL_SNAPSHOTS_SQL,
    "snapshot_counts": SNAPSHOT_COUNTS_SQL,
    "snapshot_added": SNAPSHOT_ADDED_SQL,
    "snapshot_removed": SNAPSHOT_REMOVED_SQL,
    "snapshot_diff": SNAPSHOT_DIFF_SQL,
    "pair_churn_by_month": PAIR_CHURN_BY_MONTH_SQL,
    "code_gains_losses_by_month": CODE_GAINS_LOSSES_BY_MONTH_SQL,
    "code_prevalence_by_month": CODE_PREVALENCE_BY_MONTH_SQL,
    "top_codes_by_month": TOP_CODES_BY_MONTH_SQL,
    "codes_per_id_month": CODES_PER_ID_MONTH_SQL,
    "snapshot_late_revisions": SNAPSHOT_LATE_REVISIONS_SQL,
    "snapshot_as_known_at": SNAPSHOT_AS_KNOWN_AT_SQL,
    "scd_backfill": SCD_BACKFILL_SQL,
    "scd_backfill_range": SCD_BACKFILL_RANGE_SQL,
    "scd_bootstrap": SCD_BOOTSTRAP_SQL,
    "scd_update": UPDATE_RESULT_SQL,
    "monthly_load": UPDATE_RESULT_SQL,
    "late_month_rebuild": UPDATE_RESULT_SQL,
    "scd_reconcile": SCD_RECONCILE_SQL,
    "close_intervals": CLOSE_INTERVALS_SQL,
    "open_table_after_each_month": OPEN_TABLE_AFTER_EACH_MONTH_SQL,
    "returning_pairs": RETURNING_PAIRS_SQL,
    "pair_presence_summary": PAIR_PRESENCE_SUMMARY_SQL,
    "id_lifecycle": ID_LIFECYCLE_SQL,
    "interval_length_distribution": INTERVAL_LENGTH_DISTRIBUTION_SQL,
    "interval_integrity_check": INTERVAL_INTEGRITY_CHECK_SQL,
    "as_of_equals_snapshot_check": AS_OF_EQUALS_SNAPSHOT_CHECK_SQL,
    "updates_equal_backfill_check": UPDATES_EQUAL_BACKFILL_CHECK_SQL,
    "tokenize_keys": TOKENIZE_KEYS_SQL,
    "normalize_key": NORMALIZE_KEY_SQL,
    "unique_keys_first_seen": UNIQUE_KEYS_FIRST_SEEN_SQL,
    "sniff_delimiter": SNIFF_DELIMITER_SQL,
    "validate_as_of": VALIDATE_AS_OF_SQL,
    "lookup_current": LOOKUP_CURRENT_SQL,
    "lookup_as_of": LOOKUP_AS_OF_SQL,
    "lookup_history": LOOKUP_HISTORY_SQL,
    "lookup_panel": LOOKUP_PANEL_SQL,
    "as_of_full_state": AS_OF_FULL_STATE_SQL,
    "current_state_export": CURRENT_STATE_EXPORT_SQL,
    "bulk_lookup_texts": BULK_LOOKUP_TEXTS_SQL,
    "export_results_csv": EXPORT_RESULTS_CSV_SQL,
    "stream_snapshot_ingest": BUILD_ALL_SNAPSHOTS_SQL,
    "stream_request_lookup": BULK_LOOKUP_TEXTS_SQL,
    "current_codes_since": CURRENT_CODES_SINCE_SQL,
    "open_intervals_by_start_month": OPEN_INTERVALS_BY_START_MONTH_SQL,
}
