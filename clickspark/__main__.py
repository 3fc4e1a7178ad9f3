from clickspark.cli import main

main()
