-- Every valid form walked down every tree, with its own history and with the guard's two.
-- uses: checked_forms
WITH RECURSIVE cases AS MATERIALIZED (
    SELECT row_number() OVER () AS case_no, *
    FROM (SELECT *, unnest(['own', 'without', 'with']) AS history FROM checked_forms WHERE valid)
), walk AS (
    SELECT case_no, unnest((SELECT list(DISTINCT tree_no) FROM forest_nodes)) AS tree_no, 1::BIGINT AS node_no
    FROM cases
    UNION ALL
    SELECT case_no, tree_no, 2 * node_no + if(CASE feature
        WHEN 'age' THEN age = category
        WHEN 'admission_type_id' THEN admission_type_id = category
        WHEN 'medical_specialty' THEN medical_specialty = category
        WHEN 'time_in_hospital' THEN time_in_hospital <= cut
        WHEN 'number_diagnoses' THEN number_diagnoses <= cut
        WHEN 'num_medications' THEN num_medications <= cut
        WHEN 'number_inpatient' THEN CASE history WHEN 'own' THEN number_inpatient WHEN 'with' THEN 5 ELSE 0 END <= cut
        WHEN 'number_emergency' THEN CASE history WHEN 'own' THEN number_emergency WHEN 'with' THEN 2 ELSE 0 END <= cut
        WHEN 'a1cresult' THEN a1cresult = category
        WHEN 'med_change' THEN med_change = category
    END, 0, 1)
    FROM walk JOIN forest_nodes USING (tree_no, node_no) JOIN cases USING (case_no)
    WHERE node_kind <> 'leaf'
), means AS (
    SELECT case_no, threshold, model_version, avg(p) AS p
    FROM walk JOIN forest_nodes USING (tree_no, node_no)
    WHERE node_kind = 'leaf'
    GROUP BY ALL
)
SELECT *, CASE WHEN p >= threshold THEN 'alto' WHEN p >= 0.114::DOUBLE THEN 'medio' ELSE 'bajo' END AS risk_level
FROM cases JOIN means USING (case_no)
