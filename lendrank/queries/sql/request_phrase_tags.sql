SELECT request_id,
    CASE WHEN regexp_matches(t, 'home loan|housing loan') THEN 'home'
         WHEN regexp_matches(t, 'personal loan') THEN 'personal'
         WHEN regexp_matches(t, 'auto loan|car loan|vehicle loan') THEN 'auto'
         WHEN regexp_matches(t, 'mortgage') THEN 'mortgage' END AS product,
    CASE WHEN regexp_matches(t, 'salaried') THEN 'salaried'
         WHEN regexp_matches(t, 'self employed|freelancer|independent professional') THEN 'self_employed'
         WHEN regexp_matches(t, 'business owner|entrepreneur|runs own business') THEN 'business_owner' END AS occupation
FROM (SELECT request_id, lower(request_text) AS t FROM lead_requests)
