-- Latest stored feature month per panel.
SELECT p.panel, max(f.month) AS latest_month FROM (SELECT panel FROM macro_observations UNION SELECT panel FROM feature_store) p LEFT JOIN feature_store f ON f.panel = p.panel GROUP BY p.panel
