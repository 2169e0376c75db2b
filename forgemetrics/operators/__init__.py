"""DataFrame -> DataFrame building blocks of the reports and refresh jobs."""
