WITH held AS (
  SELECT DISTINCT order_id, employee_id, valid_from_dttm AS lo, valid_to_dttm AS hi
  FROM assignment_hist WHERE NOT deleted_flg AND lo <= hi
)
SELECT a.order_id, a.employee_id, b.employee_id AS other_employee_id,
       greatest(a.lo, b.lo) AS valid_from_dttm,
       strftime(least(a.hi, b.hi), '%Y-%m-%d %H:%M:%S') AS valid_to_dttm
FROM held a JOIN held b
  ON a.order_id = b.order_id AND a.employee_id < b.employee_id AND a.lo <= b.hi AND b.lo <= a.hi
