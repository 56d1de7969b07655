"""Jobs: functions of a SparkSession and a raw-export folder that read the raw
tables, run the operators, write lake tables where the job owns one, and
return the job's result as a DataFrame."""
