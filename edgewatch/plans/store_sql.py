"""Reference SQL (DuckDB dialect) for the feature-store jobs of :mod:`edgewatch.plans.store`.

Each constant restates one job as a plain, brute-force query over ``feature_store`` registered
as a view; the test suite runs both and compares. They are written for clarity, not speed
(threshold searches try every grid point, AUC compares every pair).
"""

_SCORED = """
scored AS (
  SELECT *, (cnt_4xx + cnt_5xx + 1)::DOUBLE / (rps + 2)::DOUBLE AS score FROM feature_store
)"""

RATE_ALARM_SQL = """
SELECT batch_key, site_id, ts_min_utc, rps, label, CASE WHEN rps > 500 THEN 1 ELSE 0 END AS rate_alarm
FROM feature_store
"""

DECISION_TIERS_SQL = f"""
WITH {_SCORED}
SELECT batch_key, site_id, ts_min_utc, score,
       CASE WHEN score < 0.6 THEN 'NoAction' WHEN score < 0.85 THEN 'Challenge' ELSE 'Mitigate' END AS decision
FROM scored
"""

ALARM_TABLE_SQL = f"""
WITH {_SCORED}
SELECT batch_key, ts_min_utc, rps, label,
       CASE WHEN score >= 0.343 THEN 1 ELSE 0 END AS score_alarm,
       CASE WHEN rps > 400 THEN 1 ELSE 0 END AS rps400_alarm,
       CASE WHEN rps > 500 THEN 1 ELSE 0 END AS rps500_alarm,
       CASE WHEN rps > 600 THEN 1 ELSE 0 END AS rps600_alarm
FROM scored
"""

SERVING_FEATURES_SQL = """
SELECT batch_key, site_id, ts_min_utc, rps, cf_uniq_ip, cnt_4xx, cnt_5xx,
       coalesce(uri_entropy, 0.0) AS uri_entropy, coalesce(waf_uniq_ip, 0) AS waf_uniq_ip,
       coalesce(waf_geo_entropy, 0.0) AS waf_geo_entropy
FROM feature_store
"""

BATCH_PROFILE_SQL = """
SELECT batch_key, count(*)::BIGINT AS rows, min(rps) AS rps_min, max(rps) AS rps_max,
       list_sort(list(DISTINCT label)) AS labels, bool_and(label = 0) AS only_zero_labels,
       sum(cnt_5xx)::DOUBLE / greatest(sum(coalesce(cf_rows, rps)), 1)::DOUBLE AS share_5xx
FROM feature_store GROUP BY batch_key
"""

ATTACK_PROFILE_SQL = """
SELECT batch_key,
       count(*) FILTER (WHERE label = 1)::BIGINT AS n_pos,
       count(*) FILTER (WHERE label = 0)::BIGINT AS n_neg,
       min(rps) FILTER (WHERE label = 1) AS rps_min,
       median(rps) FILTER (WHERE label = 1)::DOUBLE AS rps_median,
       max(rps) FILTER (WHERE label = 1) AS rps_max,
       max(cf_uniq_ip) FILTER (WHERE label = 1) AS uniq_ip_max,
       min(ts_min_utc) FILTER (WHERE label = 1) AS first_attack,
       max(ts_min_utc) FILTER (WHERE label = 1) AS last_attack
FROM feature_store GROUP BY batch_key
"""

FEATURE_PREVIEW_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_key ORDER BY ts_min_utc) AS rank,
         count(*) OVER (PARTITION BY batch_key) AS n_rows,
         min(ts_min_utc) OVER (PARTITION BY batch_key) AS first_minute,
         max(ts_min_utc) OVER (PARTITION BY batch_key) AS last_minute
  FROM feature_store
)
SELECT batch_key, rank::INTEGER AS rank, ts_min_utc, rps, cf_uniq_ip, cnt_4xx, cnt_5xx, cf_rows, label,
       n_rows::BIGINT AS n_rows, first_minute, last_minute
FROM r WHERE rank <= 10
"""

LATEST_FEATURES_SCAN_SQL = """
SELECT f.* FROM feature_store f
JOIN (SELECT site_id, max(batch_key) AS batch_key FROM feature_store GROUP BY site_id) m
  USING (site_id, batch_key)
"""

LATEST_MINUTE_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts_min_utc DESC, batch_key DESC) AS r
  FROM feature_store
) WHERE r = 1
"""

FEATURE_STORE_UPSERT_SQL = """
SELECT DISTINCT site_id, ts_min_utc, batch_key, rps, cf_uniq_ip, cnt_4xx, cnt_5xx, cf_rows,
       uri_entropy, waf_uniq_ip, waf_geo_entropy, label
FROM feature_store f
WHERE batch_key = (SELECT max(batch_key) FROM feature_store g
                   WHERE g.site_id = f.site_id AND g.ts_min_utc = f.ts_min_utc)
"""

CONFUSION_METRICS_SQL = f"""
WITH {_SCORED},
c AS (
  SELECT batch_key,
    count(*) FILTER (WHERE score >= 0.343 AND label = 1)::BIGINT AS tp,
    count(*) FILTER (WHERE score >= 0.343 AND label <> 1)::BIGINT AS fp,
    count(*) FILTER (WHERE score < 0.343 AND label = 1)::BIGINT AS fn,
    count(*) FILTER (WHERE score < 0.343 AND label <> 1)::BIGINT AS tn
  FROM scored GROUP BY batch_key
),
r AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fp_rate,
    CASE WHEN tn + fp = 0 THEN 1.0 ELSE tn / (tn + fp) END AS specificity
  FROM c
)
SELECT batch_key, tp, fp, fn, tn, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  fp_rate, specificity
FROM r
"""

SCENARIO_METRICS_SQL = f"""
WITH {_SCORED},
a AS (
  SELECT batch_key, experiment_id, scenario, label, 'score' AS detector, (score >= 0.343) AS alarm FROM scored
  UNION ALL
  SELECT batch_key, experiment_id, scenario, label, 'rate', (rps > 500) FROM scored
)
SELECT batch_key, experiment_id, scenario, detector,
  count(*) FILTER (WHERE label = 0 AND alarm)::BIGINT AS false_alarms,
  count(*) FILTER (WHERE label = 1 AND alarm)::BIGINT AS true_alarms,
  count(*) FILTER (WHERE label = 1)::BIGINT AS attack_minutes
FROM a GROUP BY ALL
"""

DETECTOR_COMPARISON_SQL = f"""
WITH m AS ({SCENARIO_METRICS_SQL}),
d AS (SELECT DISTINCT experiment_id, detector FROM m)
SELECT d.experiment_id, d.detector,
  coalesce((SELECT sum(false_alarms) FROM m WHERE m.experiment_id = d.experiment_id
            AND m.detector = d.detector AND scenario IN ('A', 'C')), 0)::BIGINT AS fp_benign,
  coalesce((SELECT sum(true_alarms) FROM m WHERE m.experiment_id = d.experiment_id
            AND m.detector = d.detector AND scenario = 'B'), 0)::BIGINT || ' / ' ||
  coalesce((SELECT sum(attack_minutes) FROM m WHERE m.experiment_id = d.experiment_id
            AND m.detector = d.detector AND scenario = 'B'), 0)::BIGINT AS b_detected,
  coalesce((SELECT sum(true_alarms) FROM m WHERE m.experiment_id = d.experiment_id
            AND m.detector = d.detector AND scenario = 'D'), 0)::BIGINT || ' / ' ||
  coalesce((SELECT sum(attack_minutes) FROM m WHERE m.experiment_id = d.experiment_id
            AND m.detector = d.detector AND scenario = 'D'), 0)::BIGINT AS d_detected
FROM d
"""

GLOBAL_TIMELINE_SQL = """
SELECT experiment_id,
  row_number() OVER (PARTITION BY experiment_id
                     ORDER BY list_position(['A', 'B', 'C', 'D'], scenario), ts_min_utc, batch_key)::BIGINT
    AS minute_global,
  scenario, batch_key, ts_min_utc, rps, label
FROM feature_store
"""

TIMELINE_SEGMENTS_SQL = """
WITH c AS (SELECT experiment_id, scenario, count(*)::BIGINT AS n FROM feature_store GROUP BY ALL),
o AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY experiment_id ORDER BY list_position(['A', 'B', 'C', 'D'], scenario)
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS "offset"
  FROM c
)
SELECT experiment_id, scenario, n, "offset", "offset" + n AS seg_end, "offset" + n / 2.0 AS midpoint FROM o
"""

ALARM_POINTS_SQL = f"""
WITH t AS (
  SELECT experiment_id,
    row_number() OVER (PARTITION BY experiment_id
                       ORDER BY list_position(['A', 'B', 'C', 'D'], scenario), ts_min_utc, batch_key)::BIGINT
      AS minute_global,
    scenario, ts_min_utc, rps, (cnt_4xx + cnt_5xx + 1)::DOUBLE / (rps + 2)::DOUBLE AS score
  FROM feature_store
)
SELECT experiment_id, 'score' AS detector, minute_global, scenario, ts_min_utc, rps FROM t WHERE score >= 0.343
UNION ALL
SELECT experiment_id, 'rate', minute_global, scenario, ts_min_utc, rps FROM t WHERE rps > 500
"""

_POINTS = f"""
WITH {_SCORED},
p AS (
  SELECT batch_key, score,
    count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM scored GROUP BY batch_key, score
),
pts AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY batch_key) AS n_pos, sum(neg) OVER (PARTITION BY batch_key) AS n_neg
  FROM p WINDOW w AS (PARTITION BY batch_key ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

PR_CURVE_SQL = f"""
{_POINTS}
SELECT batch_key, score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN n_pos = 0 THEN 0.0 ELSE tp / n_pos END AS recall
FROM pts
"""

AVERAGE_PRECISION_SQL = f"""
{_POINTS}
SELECT batch_key, coalesce(sum(CASE WHEN n_pos = 0 THEN 0.0 ELSE pos / n_pos END * (tp / (tp + fp))), 0.0) AS pr_auc
FROM pts GROUP BY batch_key
"""

ROC_AUC_SQL = f"""
WITH {_SCORED}
SELECT b.batch_key,
  (SELECT avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
   FROM scored p JOIN scored n ON p.batch_key = n.batch_key
   WHERE p.batch_key = b.batch_key AND p.label = 1 AND n.label <> 1) AS roc_auc
FROM (SELECT DISTINCT batch_key FROM feature_store) b
"""

THRESHOLD_PR_SQL = f"""
{_POINTS},
f AS (
  SELECT batch_key, score, n_pos, n_neg,
    2 * (tp / (tp + fp)) * (CASE WHEN n_pos = 0 THEN 0.0 ELSE tp / n_pos END)
      / ((tp / (tp + fp)) + (CASE WHEN n_pos = 0 THEN 0.0 ELSE tp / n_pos END) + 1e-12) AS f1
  FROM pts
),
b AS (SELECT *, row_number() OVER (PARTITION BY batch_key ORDER BY f1 DESC, score ASC) AS r FROM f)
SELECT batch_key,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN score ELSE 0.5 END AS threshold,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN f1 END AS f1
FROM b WHERE r = 1
"""

THRESHOLD_GRID_SQL = f"""
WITH {_SCORED},
g AS (SELECT 0.01::DOUBLE + i::DOUBLE * 0.01::DOUBLE AS t FROM range(99) r(i)),
c AS (
  SELECT s.batch_key, g.t,
    count(*) FILTER (WHERE s.score >= g.t AND s.label = 1) AS tp,
    count(*) FILTER (WHERE s.score >= g.t AND s.label <> 1) AS fp,
    count(*) FILTER (WHERE s.score < g.t AND s.label = 1) AS fn
  FROM scored s, g GROUP BY s.batch_key, g.t
),
ok AS (
  SELECT batch_key, t, 2 * tp / (2 * tp + fp + fn) AS f1 FROM c WHERE tp + fp > 0 AND tp + fn > 0
),
b AS (SELECT *, row_number() OVER (PARTITION BY batch_key ORDER BY f1 DESC, t DESC) AS r FROM ok)
SELECT k.batch_key, coalesce(b.t, 0.5) AS threshold, b.f1
FROM (SELECT DISTINCT batch_key FROM feature_store) k LEFT JOIN b ON b.batch_key = k.batch_key AND b.r = 1
"""

THRESHOLD_LINSPACE_SQL = f"""
WITH {_SCORED},
mm AS (SELECT batch_key, min(score) AS lo, max(score) AS hi FROM scored GROUP BY batch_key),
g AS (
  SELECT mm.batch_key, mm.lo, mm.hi, k,
    CASE WHEN k = 1000 THEN hi ELSE k::DOUBLE * ((hi - lo) / 1000.0) + lo END AS t
  FROM mm, range(1001) r(k)
),
c AS (
  SELECT g.batch_key, g.lo, g.hi, g.k, g.t,
    count(*) FILTER (WHERE s.score >= g.t AND s.label = 1) AS tp,
    count(*) FILTER (WHERE s.score >= g.t AND s.label <> 1) AS fp,
    count(*) FILTER (WHERE s.score < g.t AND s.label = 1) AS fn
  FROM g JOIN scored s ON s.batch_key = g.batch_key GROUP BY ALL
),
b AS (
  SELECT *, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
    row_number() OVER (PARTITION BY batch_key ORDER BY
      CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END DESC, k ASC) AS r
  FROM c
)
SELECT batch_key, CASE WHEN lo = hi THEN lo ELSE t END AS threshold, CASE WHEN lo = hi THEN 0.0 ELSE f1 END AS f1
FROM b WHERE r = 1
"""

DETECTION_DELAY_OPEN_SQL = f"""
WITH {_SCORED},
s AS (SELECT batch_key, min(ts_min_utc) AS attack_start FROM scored WHERE label = 1 GROUP BY batch_key),
f AS (
  SELECT s.batch_key, s.attack_start,
    (SELECT min(ts_min_utc) FROM scored x WHERE x.batch_key = s.batch_key AND x.score >= 0.343
       AND x.ts_min_utc >= s.attack_start) AS first_alarm
  FROM s
)
SELECT *, floor(date_diff('second', attack_start, first_alarm) / 60)::BIGINT AS delay_min FROM f
"""

DETECTION_DELAY_BOUNDED_SQL = f"""
WITH {_SCORED},
s AS (SELECT batch_key, min(ts_min_utc) AS attack_start, max(ts_min_utc) AS attack_end
      FROM scored WHERE label = 1 GROUP BY batch_key),
f AS (
  SELECT s.batch_key, s.attack_start, s.attack_end,
    (SELECT min(ts_min_utc) FROM scored x WHERE x.batch_key = s.batch_key AND x.score >= 0.343
       AND x.ts_min_utc BETWEEN s.attack_start AND s.attack_end) AS first_alarm
  FROM s
)
SELECT *, date_diff('second', attack_start, first_alarm) / 60.0 AS delay_min FROM f
"""

CLASS_TAIL_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT CASE WHEN scenario = 'B' THEN 'pos' ELSE 'neg' END AS part, *,
    row_number() OVER (PARTITION BY experiment_id, scenario ORDER BY ts_min_utc DESC) AS r
  FROM feature_store WHERE (scenario = 'B' AND label = 1) OR (scenario = 'A' AND label = 0)
) WHERE r <= 4
"""

BENIGN_HEAD_SQL = """
SELECT * EXCLUDE (r) REPLACE (0 AS label) FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY ts_min_utc) AS r
  FROM feature_store WHERE scenario = 'C'
) WHERE r <= 5
"""

LABEL_INTERVALS_PARSE_SQL = """
SELECT site_id, start_utc::TIMESTAMPTZ AS start_utc, end_utc::TIMESTAMPTZ AS end_utc, label FROM label_intervals
"""

BATCH_INTERVAL_OVERLAP_SQL = """
SELECT w.batch_id, w.site_id, i.start_utc::TIMESTAMPTZ AS start_utc, i.end_utc::TIMESTAMPTZ AS end_utc, i.label
FROM batch_windows w JOIN label_intervals i ON i.site_id = w.site_id
WHERE w.start_iso::TIMESTAMPTZ <= w.end_iso::TIMESTAMPTZ
  AND i.end_utc::TIMESTAMPTZ >= w.start_iso::TIMESTAMPTZ AND i.start_utc::TIMESTAMPTZ <= w.end_iso::TIMESTAMPTZ
"""

WAF_BAD_RECORDS_SQL = """
SELECT request_id, source_id, delivered_at, CASE WHEN event_ms IS NULL THEN 'no_time' ELSE 'no_request' END AS reason
FROM waf_events WHERE event_ms IS NULL OR http_request IS NULL
"""

_STORE_COLS = ("batch_key, experiment_id, site_id, scenario, ts_min_utc, rps, cf_uniq_ip, cnt_4xx, cnt_5xx, "
               "cf_rows, uri_entropy, waf_uniq_ip, waf_geo_entropy, label, batch_start_iso, batch_end_iso")

_SPLITS = f"""
tail AS (
  SELECT {_STORE_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id, scenario ORDER BY ts_min_utc DESC) AS r
    FROM feature_store WHERE (scenario = 'B' AND label = 1) OR (scenario = 'A' AND label = 0)
  ) WHERE r <= 4
),
x AS (SELECT {_STORE_COLS} FROM feature_store WHERE scenario IN ('A', 'B')),
has AS (SELECT DISTINCT experiment_id, scenario FROM tail),
pool AS (
  SELECT {_STORE_COLS} FROM (
    SELECT * FROM x WHERE (experiment_id, scenario) IN (SELECT (experiment_id, scenario) FROM has)
    UNION ALL SELECT * FROM tail
  ) GROUP BY ALL HAVING count(*) = 1
  UNION ALL
  SELECT * FROM x WHERE (experiment_id, scenario) NOT IN (SELECT (experiment_id, scenario) FROM has)
),
splits AS (
  SELECT 'TRAIN' AS split, * FROM pool
  UNION ALL SELECT 'VAL', * FROM tail
  UNION ALL SELECT 'TEST', {_STORE_COLS} FROM feature_store WHERE scenario = 'C'
)"""

TRAIN_POOL_SQL = f"""
WITH {_SPLITS}
SELECT * FROM pool
"""

TRAINING_DATASET_BUILD_SQL = f"""
WITH {_SPLITS}
SELECT * FROM splits
"""

SPLIT_STATS_SQL = f"""
WITH {_SPLITS},
r AS (
  SELECT experiment_id, 'ALL' AS split, label FROM feature_store WHERE scenario IN ('A', 'B', 'C')
  UNION ALL SELECT experiment_id, split, label FROM splits
),
g AS (SELECT DISTINCT experiment_id, s.split FROM feature_store,
      (VALUES ('ALL'), ('TRAIN'), ('VAL'), ('TEST')) s(split))
SELECT g.experiment_id, g.split,
  count(r.label)::BIGINT AS rows,
  count(r.label) FILTER (WHERE r.label = 0)::BIGINT AS n_label0,
  count(r.label) FILTER (WHERE r.label = 1)::BIGINT AS n_label1
FROM g LEFT JOIN r ON r.experiment_id = g.experiment_id AND r.split = g.split
GROUP BY g.experiment_id, g.split
"""

_REPORT = f"""
WITH {_SPLITS},
s AS (
  SELECT experiment_id, split, label, (cnt_4xx + cnt_5xx + 1)::DOUBLE / (rps + 2)::DOUBLE AS score
  FROM splits WHERE split IN ('VAL', 'TEST')
),
p AS (
  SELECT experiment_id, split, score,
    count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM s GROUP BY ALL
),
pts AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY experiment_id, split) AS n_pos,
    sum(neg) OVER (PARTITION BY experiment_id, split) AS n_neg
  FROM p WINDOW w AS (PARTITION BY experiment_id, split ORDER BY score DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
auc AS (
  SELECT experiment_id, split,
    coalesce(sum(CASE WHEN n_pos = 0 THEN 0.0 ELSE pos / n_pos END * (tp / (tp + fp))), 0.0) AS pr_auc,
    CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0
      THEN sum(neg * (tp - pos + pos / 2.0)) / (max(n_pos) * max(n_neg)) END AS roc_auc
  FROM pts GROUP BY ALL
)"""

_TUNED = """
f AS (
  SELECT experiment_id, score, n_pos, n_neg,
    2 * (tp / (tp + fp)) * (CASE WHEN n_pos = 0 THEN 0.0 ELSE tp / n_pos END)
      / ((tp / (tp + fp)) + (CASE WHEN n_pos = 0 THEN 0.0 ELSE tp / n_pos END) + 1e-12) AS f1
  FROM pts WHERE split = 'VAL'
),
thr AS (
  SELECT experiment_id, CASE WHEN n_pos > 0 AND n_neg > 0 THEN score ELSE 0.5 END AS threshold FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY f1 DESC, score ASC) AS r FROM f
  ) WHERE r = 1
)"""

_AT_THRESHOLD = """
c AS (
  SELECT s.experiment_id, s.split, t.threshold,
    count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
    count(*) FILTER (WHERE score >= threshold AND label <> 1) AS fp,
    count(*) FILTER (WHERE score < threshold AND label = 1) AS fn,
    count(*) FILTER (WHERE score < threshold AND label <> 1) AS tn
  FROM s JOIN thr t USING (experiment_id) GROUP BY ALL
),
m AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy
  FROM c
)"""

CLASSIFICATION_REPORT_SQL = f"""
{_REPORT},
{_TUNED},
{_AT_THRESHOLD}
SELECT m.experiment_id, m.split, threshold, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  accuracy, pr_auc, roc_auc
FROM m JOIN auc USING (experiment_id, split)
"""

FIXED_THRESHOLD_REPORT_SQL = f"""
{_REPORT},
thr AS (SELECT DISTINCT experiment_id, 0.343 AS threshold FROM s),
{_AT_THRESHOLD}
SELECT m.experiment_id, m.split, threshold, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  accuracy, pr_auc, roc_auc,
  CASE WHEN m.split = 'TEST' THEN tp::BIGINT END AS tp, CASE WHEN m.split = 'TEST' THEN fp::BIGINT END AS fp,
  CASE WHEN m.split = 'TEST' THEN fn::BIGINT END AS fn, CASE WHEN m.split = 'TEST' THEN tn::BIGINT END AS tn,
  CASE WHEN m.split = 'TEST' THEN fp / greatest(tn + fp, 1) END AS fp_rate,
  CASE WHEN m.split = 'TEST' THEN tn / greatest(tn + fp, 1) END AS specificity
FROM m JOIN auc USING (experiment_id, split)
"""

ZSCORE_STANDARDIZE_SQL = f"""
WITH {_SPLITS},
t AS (SELECT experiment_id, rps::DOUBLE AS rps, cf_uniq_ip::DOUBLE AS cf_uniq_ip, cnt_4xx::DOUBLE AS cnt_4xx,
             cnt_5xx::DOUBLE AS cnt_5xx, coalesce(cf_rows, rps)::DOUBLE AS cf_rows FROM splits WHERE split = 'TRAIN'),
u AS (UNPIVOT t ON rps, cf_uniq_ip, cnt_4xx, cnt_5xx, cf_rows INTO NAME feature VALUE x)
SELECT experiment_id, feature, avg(x) AS mean,
  CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS sd
FROM u GROUP BY ALL
"""

CLASS_WEIGHTS_SQL = f"""
WITH {_SPLITS},
t AS (SELECT experiment_id, label FROM splits WHERE split = 'TRAIN')
SELECT experiment_id, label, (SELECT count(*) FROM t u WHERE u.experiment_id = c.experiment_id)::BIGINT AS n,
  count(*)::BIGINT AS n_class,
  (SELECT count(*) FROM t u WHERE u.experiment_id = c.experiment_id) / (2.0 * count(*)) AS weight
FROM t c GROUP BY experiment_id, label
"""

WAF_ATTACK_RESPONSE_SQL = f"""
WITH intervals AS ({LABEL_INTERVALS_PARSE_SQL}),
attacks AS (SELECT DISTINCT site_id, start_utc, end_utc FROM intervals WHERE label = 1 AND start_utc <= end_utc),
records AS (
  SELECT request_id, any_value(source_id) AS source_id, any_value(action) AS action, any_value(epoch_ms(event_ms)) AS at
  FROM waf_events WHERE event_ms IS NOT NULL AND http_request IS NOT NULL GROUP BY request_id
),
met AS (
  SELECT a.site_id, a.start_utc, a.end_utc, count(r.request_id)::BIGINT AS requests,
         count(*) FILTER (WHERE r.action = 'BLOCK')::BIGINT AS blocked, min(r.at) FILTER (WHERE r.action = 'BLOCK') AS first_block
  FROM attacks a LEFT JOIN records r ON r.source_id = a.site_id AND r.at BETWEEN a.start_utc AND a.end_utc
  WHERE a.site_id IN (SELECT source_id FROM records)
  GROUP BY a.site_id, a.start_utc, a.end_utc
)
SELECT site_id, start_utc, end_utc, requests, blocked, CASE WHEN requests > 0 THEN blocked / requests END AS blocked_share, first_block,
       (epoch_us(first_block) - epoch_us(start_utc)) / 1e6 AS delay_s
FROM met
"""

REFERENCE_SQL = {
    "waf_attack_response": WAF_ATTACK_RESPONSE_SQL,
    "rate_alarm": RATE_ALARM_SQL,
    "decision_tiers": DECISION_TIERS_SQL,
    "alarm_table": ALARM_TABLE_SQL,
    "serving_features": SERVING_FEATURES_SQL,
    "batch_profile": BATCH_PROFILE_SQL,
    "attack_profile": ATTACK_PROFILE_SQL,
    "feature_preview": FEATURE_PREVIEW_SQL,
    "latest_features_scan": LATEST_FEATURES_SCAN_SQL,
    "latest_minute": LATEST_MINUTE_SQL,
    "feature_store_upsert": FEATURE_STORE_UPSERT_SQL,
    "confusion_metrics": CONFUSION_METRICS_SQL,
    "scenario_metrics": SCENARIO_METRICS_SQL,
    "detector_comparison": DETECTOR_COMPARISON_SQL,
    "global_timeline": GLOBAL_TIMELINE_SQL,
    "timeline_segments": TIMELINE_SEGMENTS_SQL,
    "alarm_points": ALARM_POINTS_SQL,
    "pr_curve": PR_CURVE_SQL,
    "average_precision": AVERAGE_PRECISION_SQL,
    "roc_auc": ROC_AUC_SQL,
    "threshold_pr": THRESHOLD_PR_SQL,
    "threshold_grid": THRESHOLD_GRID_SQL,
    "threshold_linspace": THRESHOLD_LINSPACE_SQL,
    "detection_delay_open": DETECTION_DELAY_OPEN_SQL,
    "detection_delay_bounded": DETECTION_DELAY_BOUNDED_SQL,
    "class_tail": CLASS_TAIL_SQL,
    "benign_head": BENIGN_HEAD_SQL,
    "label_intervals_parse": LABEL_INTERVALS_PARSE_SQL,
    "batch_interval_overlap": BATCH_INTERVAL_OVERLAP_SQL,
    "waf_bad_records": WAF_BAD_RECORDS_SQL,
    "train_pool": TRAIN_POOL_SQL,
    "training_dataset_build": TRAINING_DATASET_BUILD_SQL,
    "split_stats": SPLIT_STATS_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "fixed_threshold_report": FIXED_THRESHOLD_REPORT_SQL,
    "zscore_standardize": ZSCORE_STANDARDIZE_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
}
