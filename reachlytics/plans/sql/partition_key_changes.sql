-- The same figures as the plain comparison of the two partitions.
{{partition_overlap}}
