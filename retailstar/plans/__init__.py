"""Plans: the star-schema builds, the reports, the refresh jobs and the
analytics built on them. Each is a function from DataFrames to a DataFrame;
jobs at the edges read and write tables."""
