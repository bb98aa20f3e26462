SELECT *, count(*) AS copies FROM user_visit_action GROUP BY ALL
