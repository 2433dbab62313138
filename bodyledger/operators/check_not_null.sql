-- Required columns with NULLs.
select table_name, column_name, n_failures from null_counts where n_failures > 0
