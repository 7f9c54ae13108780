from trendlens.cli import main

main()
