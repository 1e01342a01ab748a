SELECT job_id, db_id, file_path, coalesce(owner_name, 'sa') AS owner_name,
    list_aggregate([step.step_name FOR step IN list_sort(steps)], 'string_agg', ' | ')
        AS step_names,
    list_aggregate(list_sort([entry.schedule_name FOR entry IN schedules]), 'string_agg', ' | ')
        AS schedule_names
FROM routed_jobs WHERE is_exported
