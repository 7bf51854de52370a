-- Borrowers whose peer group is null or not published.
SELECT customer_id, peer_group,
       CASE WHEN peer_group IS NULL THEN 'NULL_GROUP' ELSE 'UNPUBLISHED' END AS reason
FROM borrowers b
WHERE peer_group IS NULL
   OR NOT EXISTS (SELECT 1 FROM peer_averages p WHERE p.peer_group = b.peer_group)
