from oddsloom.cli import main

main()
