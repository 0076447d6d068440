"""DuckDB reference queries for the jobs that conform and validate account records."""

from siltbed.jobs.accounts_sql import ACCOUNT_FIELDS, MESSAGES_CTE

CONFORM_ACCOUNT_RECORDS = f"""
WITH {MESSAGES_CTE}
SELECT topic, log_partition, log_offset, {ACCOUNT_FIELDS} FROM messages WHERE NOT tombstone
"""

VALIDATE_ACCOUNT_RECORDS = f"""
WITH {MESSAGES_CTE},
checked AS (
    SELECT topic, log_partition, log_offset, [fault FOR fault IN [
        CASE WHEN r.amount_payed IS NOT NULL AND m.amount_payed IS NULL THEN 'bad_amount' END,
        CASE WHEN r.registration_date IS NOT NULL AND m.registration_date IS NULL
             THEN 'bad_date' END,
        CASE WHEN octet_length(r.fingertips) <> 16 THEN 'bad_length' END,
        CASE WHEN r.country_code NOT IN ('US', 'CA', 'UK') THEN 'bad_symbol' END,
        CASE WHEN r.last_visited IS NOT NULL AND m.last_visited IS NULL THEN 'bad_time' END,
        CASE WHEN r.id IS NULL OR r.has_account IS NULL OR r.group_id IS NULL
               OR r.match_precision_float IS NULL OR r.match_precision_double IS NULL
               OR r.last_visited IS NULL OR r.amount_payed IS NULL OR r.registration_date IS NULL
               OR r.fingertips IS NULL OR r.friends_ids IS NULL OR r.preferences IS NULL
               OR r.personal_record.name IS NULL OR r.personal_record.surname IS NULL
               OR r.personal_record.email IS NULL OR r.country_code IS NULL
             THEN 'missing_field' END,
        CASE WHEN list_count(r.friends_ids) < len(r.friends_ids)
               OR list_count(map_values(r.preferences)) < cardinality(r.preferences)
             THEN 'null_element' END] IF fault IS NOT NULL] AS faults
    FROM account_log r JOIN messages m USING (topic, log_partition, log_offset)
    WHERE NOT r.tombstone)
SELECT topic, log_partition, log_offset, len(faults) = 0 AS accepted, faults FROM checked
"""
