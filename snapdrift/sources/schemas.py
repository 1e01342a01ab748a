"""Declared schemas of the twelve input tables. Timestamps are UTC, stored without a time zone."""

_TYPE_FIELDS = "type_name string, type_schema string, max_length int, num_precision int, num_scale int"

SCHEMAS = {
    "servers": """
        server_id bigint, server_name string,
        settings array<struct<setting_key string, setting_value string, description string>>,
        job_patterns array<struct<pattern string, is_active boolean, description string>>
    """,
    "sources": """
        db_id bigint, server_id bigint, database_name string, is_active boolean,
        folder_name string, environment string, description string,
        modified_at timestamp_ntz, modified_by string, db_state string, read_error string,
        compatibility_level int, collation_name string,
        table_specs array<struct<
            schema_name string, table_name string, is_active boolean, order_by string,
            exclude_columns string, mask_columns string, description string>>
    """,
    "config_requests": """
        request_id bigint, server_id bigint, target string, entry_name string,
        schema_name string, table_name string, setting_value string, is_active boolean,
        order_by string, exclude_columns string, mask_columns string, description string,
        requested_at timestamp_ntz, requested_by string
    """,
    "sys_objects": f"""
        db_id bigint, object_id bigint, kind string, schema_name string, object_name string,
        is_shipped boolean, is_disabled boolean, is_system_named boolean,
        parent_id bigint, history_id bigint, referenced_id bigint, definition string,
        uses_ansi_nulls boolean, uses_quoted_identifier boolean, owner_name string,
        base_type struct<{_TYPE_FIELDS}>,
        sequence_info struct<
            start_value string, step_value string, min_value string, max_value string,
            is_cycling boolean, is_cached boolean, cache_size int>,
        fk_info struct<delete_action string, update_action string, is_not_trusted boolean>,
        fk_columns array<struct<ordinal int, column_id int, referenced_column_id int>>,
        parameters array<struct<
            parameter_id int, parameter_name string, {_TYPE_FIELDS}, is_output boolean>>,
        properties array<struct<column_id int, property_name string, property_value string>>
    """,
    "sys_columns": f"""
        db_id bigint, object_id bigint, column_id int, column_name string, {_TYPE_FIELDS},
        user_type_id bigint, is_nullable boolean, is_sparse boolean, is_rowguid boolean,
        is_hidden boolean, period_kind int,
        identity_info struct<start_value string, step_value string>,
        computed_info struct<definition string, is_persisted boolean>,
        default_info struct<default_name string, definition string, is_system_named boolean>,
        is_sensitive boolean
    """,
    "sys_indexes": """
        db_id bigint, object_id bigint, index_id int, index_name string, index_type int,
        is_unique boolean, is_primary_key boolean, is_unique_constraint boolean,
        is_system_named boolean, is_hypothetical boolean, ignore_dup_key boolean,
        filter_definition string,
        index_columns array<struct<
            index_column_id int, column_id int, key_ordinal int,
            is_descending boolean, is_included boolean>>
    """,
    "agent_jobs": """
        job_id string, server_id bigint, job_name string, is_enabled boolean, description string,
        category_name string, owner_name string, notify_level_eventlog int,
        notify_level_email int, operator_name string, delete_level int, start_step_id int,
        steps array<struct<
            step_id int, step_name string, subsystem string, database_name string,
            proxy_name string, command string, on_success_action int, on_success_step_id int,
            on_fail_action int, on_fail_step_id int, retry_attempts int, retry_interval int,
            output_file_name string, flags int>>,
        schedules array<struct<
            schedule_id int, schedule_name string, enabled int, freq_type int, freq_interval int,
            freq_subday_type int, freq_subday_interval int, freq_relative_interval int,
            freq_recurrence_factor int, active_start_date int, active_end_date int,
            active_start_time int, active_end_time int>>
    """,
    "config_rows": """
        db_id bigint, object_id bigint, captured_on date, entry_no bigint, entry_key string,
        text_value string, amount decimal(19,4), ratio double, is_enabled boolean,
        valid_from date, changed_at timestamp_ntz, row_guid string, payload binary,
        secret string, row_version binary
    """,
    "deliveries": """
        run_id bigint, server_id bigint, scope_name string, file_path string, object_type string,
        schema_name string, object_name string, content string, received_at timestamp_ntz
    """,
    "repo_files": "file_path string, content string, modified_at timestamp_ntz",
    "export_runs": """
        run_id bigint, server_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz,
        export_mode string, started_by string
    """,
    "run_log": """
        log_id bigint, run_id bigint, server_id bigint, logged_at timestamp_ntz,
        log_level string, origin string, database_name string, message string,
        received_at timestamp_ntz
    """,
}
