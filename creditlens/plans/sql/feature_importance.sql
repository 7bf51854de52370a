-- Features of the default model version ranked by mean split gain.
WITH splits AS (
  SELECT DISTINCT ON (tree, node) feature, gain
  FROM model_trees WHERE model_version = 'risk_gbt_v2' AND feature IS NOT NULL
), f AS (
  SELECT feature, count(*) AS splits, avg(gain) AS mean_gain FROM splits GROUP BY feature
)
SELECT feature, splits, mean_gain,
       CAST(row_number() OVER (ORDER BY mean_gain DESC, feature ASC) AS INTEGER) AS rank
FROM f QUALIFY rank <= 38
