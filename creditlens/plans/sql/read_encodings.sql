-- Dictionary of risk_gbt_v2 inverted to label -> code; a repeated label keeps its last code.
WITH d AS (SELECT doc::JSON AS j FROM encoding_docs WHERE model_version = 'risk_gbt_v2'),
f AS (SELECT unnest(json_keys(j)) AS feature, j FROM d),
k AS (SELECT feature, j, json_keys(j -> feature) AS codes FROM f),
e AS (
  SELECT feature, codes[i] AS code, (j -> feature) ->> codes[i] AS label, i AS pos
  FROM k, LATERAL (SELECT unnest(range(1, len(codes) + 1)) AS i)
)
SELECT feature, label, CAST(arg_max(code, pos) AS INTEGER) AS code
FROM e GROUP BY feature, label
